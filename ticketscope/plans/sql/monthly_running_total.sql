-- Tickets per creation month and the cumulative total in month order.
WITH g AS (SELECT strftime(created_date, '%Y-%m') AS month, count(*)::BIGINT AS tickets_this_month
           FROM tickets GROUP BY 1)
SELECT month, tickets_this_month,
       sum(tickets_this_month) OVER (ORDER BY month NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_total
FROM g ORDER BY month NULLS FIRST
