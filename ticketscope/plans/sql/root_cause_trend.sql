-- Incidents per creation month and stored cause.
SELECT strftime(created_date, '%Y-%m') AS month, root_cause, count(*)::BIGINT AS incident_count
FROM tickets GROUP BY 1, 2 ORDER BY month NULLS FIRST, incident_count DESC, root_cause NULLS FIRST
