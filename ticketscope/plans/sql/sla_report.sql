-- SLA figures for Closed tickets whose priority is 'Critical' ignoring case and accents.
SELECT 'Critical' AS priority_filter,
       count(*)::BIGINT AS total_tickets,
       sum(CASE WHEN resolution_hours <= sla_hours THEN 1 ELSE 0 END)::BIGINT AS met_sla,
       sum(CASE WHEN resolution_hours > sla_hours THEN 1 ELSE 0 END)::BIGINT AS breached_sla,
       ((20000 * sum(CASE WHEN resolution_hours <= sla_hours THEN 1 ELSE 0 END) + count(*))
         // (2 * nullif(count(*), 0)))::DOUBLE / 100 AS compliance_pct,
       ((20 * sum(resolution_hours) + count(resolution_hours))
         // (2 * nullif(count(resolution_hours), 0)))::DOUBLE / 10 AS avg_resolution_hrs
FROM tickets
WHERE status = 'Closed' AND lower(strip_accents(priority)) = 'critical'
