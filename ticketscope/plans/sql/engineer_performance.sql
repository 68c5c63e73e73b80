-- Engineers (name, team) resolving the most Closed tickets; top 15.
SELECT e.engineer_name, e.team,
       count(*)::BIGINT AS tickets_resolved,
       ((20 * sum(t.resolution_hours) + count(t.resolution_hours))
         // (2 * nullif(count(t.resolution_hours), 0)))::DOUBLE / 10 AS avg_resolution_hrs,
       ((20000 * count(*) FILTER (WHERE t.resolution_hours <= t.sla_hours) + count(*))
         // (2 * count(*)))::DOUBLE / 100 AS sla_compliance_pct,
       ((200 * sum(f.rating) + count(f.rating)) // (2 * nullif(count(f.rating), 0)))::DOUBLE / 100 AS avg_csat
FROM tickets t
JOIN support_engineers e ON t.engineer_id = e.engineer_id
LEFT JOIN customer_feedback f ON f.ticket_id = t.ticket_id
WHERE t.status = 'Closed'
GROUP BY e.engineer_name, e.team
ORDER BY tickets_resolved DESC, engineer_name NULLS FIRST, team NULLS FIRST
LIMIT 15
