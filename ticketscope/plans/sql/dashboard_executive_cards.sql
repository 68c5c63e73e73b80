-- The six headline figures of the executive page.
WITH t AS (
  SELECT count(*)::BIGINT AS total_tickets,
         count(*) FILTER (WHERE status = 'Open')::BIGINT AS open_tickets,
         ((20000 * count(*) FILTER (WHERE status = 'Closed' AND resolution_hours <= sla_hours)
           + count(*) FILTER (WHERE status = 'Closed'))
           // (2 * nullif(count(*) FILTER (WHERE status = 'Closed'), 0)))::DOUBLE / 100 AS sla_compliance_pct,
         ((200 * sum(resolution_hours) FILTER (WHERE status = 'Closed')
           + count(resolution_hours) FILTER (WHERE status = 'Closed'))
           // (2 * nullif(count(resolution_hours) FILTER (WHERE status = 'Closed'), 0)))::DOUBLE / 100 AS avg_resolution_hours,
         count(*) FILTER (WHERE status = 'Closed' AND resolution_hours > sla_hours)::BIGINT AS sla_breaches
  FROM tickets),
f AS (SELECT ((200 * sum(rating) + count(rating)) // (2 * nullif(count(rating), 0)))::DOUBLE / 100 AS avg_csat
      FROM customer_feedback)
SELECT total_tickets, open_tickets, sla_compliance_pct, avg_resolution_hours, avg_csat, sla_breaches FROM t, f
