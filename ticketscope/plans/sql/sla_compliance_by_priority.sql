-- Closed tickets meeting and breaching SLA per stored priority.
WITH g AS (
  SELECT priority, count(*) AS n,
         count(*) FILTER (WHERE resolution_hours <= sla_hours) AS met,
         count(*) FILTER (WHERE resolution_hours > sla_hours) AS breached
  FROM tickets WHERE status = 'Closed' GROUP BY priority)
SELECT priority, n::BIGINT AS total_tickets, met::BIGINT AS met_sla, breached::BIGINT AS breached_sla,
       ((20000 * met + n) // (2 * n))::DOUBLE / 100 AS compliance_pct
FROM g
ORDER BY coalesce(list_position(['Critical', 'High', 'Medium', 'Low'], priority), 0), priority NULLS FIRST
