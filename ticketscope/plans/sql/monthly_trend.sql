-- Tickets, critical and Closed tickets per creation month with growth over the previous month present.
WITH g AS (
  SELECT strftime(created_date, '%Y-%m') AS month, count(*)::BIGINT AS total_tickets,
         count(*) FILTER (WHERE priority = 'Critical')::BIGINT AS critical_tickets,
         count(*) FILTER (WHERE status = 'Closed')::BIGINT AS resolved_tickets
  FROM tickets GROUP BY 1),
l AS (SELECT *, lag(total_tickets) OVER (ORDER BY month NULLS FIRST) AS prev_month_tickets FROM g)
SELECT month, total_tickets, critical_tickets, resolved_tickets, prev_month_tickets,
       (sign(total_tickets - prev_month_tickets)
         * ((2 * abs(total_tickets - prev_month_tickets) * 10000 + prev_month_tickets)
            // (2 * nullif(prev_month_tickets, 0))))::DOUBLE / 100 AS mom_growth_pct
FROM l ORDER BY month NULLS FIRST
