-- Compliance of Closed tickets per creation month and stored priority.
SELECT strftime(created_date, '%Y-%m') AS month, priority,
       count(*)::BIGINT AS closed_tickets,
       count(*) FILTER (WHERE resolution_hours <= sla_hours)::BIGINT AS met_sla,
       count(*) FILTER (WHERE resolution_hours > sla_hours)::BIGINT AS breached_sla,
       ((20000 * count(*) FILTER (WHERE resolution_hours <= sla_hours) + count(*)) // (2 * count(*)))::DOUBLE / 100 AS compliance_pct
FROM tickets WHERE status = 'Closed'
GROUP BY 1, 2
ORDER BY month NULLS FIRST, coalesce(list_position(['Critical', 'High', 'Medium', 'Low'], priority), 0), priority NULLS FIRST
