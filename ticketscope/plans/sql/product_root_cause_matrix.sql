-- Incidents, hours and compliance per product name (versions merged) and cause.
SELECT p.product_name, t.root_cause, count(*)::BIGINT AS incident_count,
       ((20 * sum(t.resolution_hours) + count(t.resolution_hours))
         // (2 * nullif(count(t.resolution_hours), 0)))::DOUBLE / 10 AS avg_resolution_hrs,
       ((20000 * count(*) FILTER (WHERE t.resolution_hours <= t.sla_hours) + count(*)) // (2 * count(*)))::DOUBLE / 100 AS sla_compliance_pct
FROM tickets t JOIN products p ON t.product_id = p.product_id
GROUP BY p.product_name, t.root_cause
ORDER BY product_name NULLS FIRST, incident_count DESC, root_cause NULLS FIRST
