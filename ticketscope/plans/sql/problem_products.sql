-- Volume, critical count and compliance over all tickets per product name and version.
SELECT p.product_name, p.release_version,
       count(*)::BIGINT AS total_issues,
       count(*) FILTER (WHERE t.priority = 'Critical')::BIGINT AS critical_issues,
       ((20000 * count(*) FILTER (WHERE t.resolution_hours <= t.sla_hours) + count(*))
         // (2 * count(*)))::DOUBLE / 100 AS sla_compliance_pct
FROM tickets t JOIN products p ON t.product_id = p.product_id
GROUP BY p.product_name, p.release_version
ORDER BY total_issues DESC, product_name NULLS FIRST, release_version NULLS FIRST
