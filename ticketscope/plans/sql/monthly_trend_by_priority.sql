-- Tickets per creation month and stored priority.
SELECT strftime(created_date, '%Y-%m') AS month, priority, count(*)::BIGINT AS ticket_count
FROM tickets GROUP BY 1, 2
ORDER BY month NULLS FIRST, coalesce(list_position(['Critical', 'High', 'Medium', 'Low'], priority), 0), priority NULLS FIRST
