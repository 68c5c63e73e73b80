-- Closed-ticket breach figures and rating per cause, with an action flag.
WITH closed AS (
  SELECT root_cause, count(*)::BIGINT AS total_incidents,
         count(*) FILTER (WHERE priority = 'Critical')::BIGINT AS critical_count,
         ((20 * sum(resolution_hours) + count(resolution_hours))
           // (2 * nullif(count(resolution_hours), 0)))::DOUBLE / 10 AS avg_resolution_hrs,
         count(*) FILTER (WHERE resolution_hours > sla_hours)::BIGINT AS sla_breaches,
         ((2000 * count(*) FILTER (WHERE resolution_hours > sla_hours) + count(*)) // (2 * count(*)))::DOUBLE / 10 AS breach_rate_pct
  FROM tickets WHERE status = 'Closed' GROUP BY root_cause),
csat AS (
  SELECT t.root_cause,
         ((200 * sum(f.rating) + count(f.rating)) // (2 * nullif(count(f.rating), 0)))::DOUBLE / 100 AS avg_csat
  FROM tickets t JOIN customer_feedback f ON f.ticket_id = t.ticket_id GROUP BY t.root_cause)
SELECT c.root_cause, total_incidents, critical_count, avg_resolution_hrs, sla_breaches, breach_rate_pct, avg_csat,
       CASE WHEN critical_count > 500 AND avg_csat < 3.5 THEN 'IMMEDIATE ACTION'
            WHEN critical_count > 300 OR avg_csat < 3.8 THEN 'MONITOR CLOSELY'
            ELSE 'STABLE' END AS action_required
FROM closed c JOIN csat s ON c.root_cause = s.root_cause
ORDER BY critical_count DESC, root_cause NULLS FIRST
