-- Share of Closed tickets resolved within their SLA.
SELECT ((20000 * count(*) FILTER (WHERE resolution_hours <= sla_hours) + count(*))
        // (2 * nullif(count(*), 0)))::DOUBLE / 100 AS sla_compliance_pct
FROM tickets WHERE status = 'Closed'
