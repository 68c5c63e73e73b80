-- Closed tickets, hours, compliance and rating per engineer id and creation month.
SELECT t.engineer_id, strftime(t.created_date, '%Y-%m') AS month,
       count(*)::BIGINT AS tickets_resolved,
       ((20 * sum(t.resolution_hours) + count(t.resolution_hours))
         // (2 * nullif(count(t.resolution_hours), 0)))::DOUBLE / 10 AS avg_resolution_hrs,
       ((20000 * count(*) FILTER (WHERE t.resolution_hours <= t.sla_hours) + count(*))
         // (2 * count(*)))::DOUBLE / 100 AS sla_compliance_pct,
       ((200 * sum(f.rating) + count(f.rating)) // (2 * nullif(count(f.rating), 0)))::DOUBLE / 100 AS avg_csat
FROM tickets t LEFT JOIN customer_feedback f ON f.ticket_id = t.ticket_id
WHERE t.status = 'Closed' AND t.engineer_id IS NOT NULL
GROUP BY 1, 2 ORDER BY engineer_id, month NULLS FIRST
