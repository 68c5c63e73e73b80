-- Closed tickets with mean (1 place), fastest and slowest hours per creation month and stored priority.
SELECT strftime(created_date, '%Y-%m') AS month, priority,
       count(*)::BIGINT AS closed_tickets,
       ((20 * sum(resolution_hours) + count(resolution_hours))
         // (2 * nullif(count(resolution_hours), 0)))::DOUBLE / 10 AS avg_resolution_hrs,
       min(resolution_hours)::INTEGER AS fastest_hours,
       max(resolution_hours)::INTEGER AS slowest_hours
FROM tickets WHERE status = 'Closed'
GROUP BY 1, 2
ORDER BY month NULLS FIRST, coalesce(list_position(['Critical', 'High', 'Medium', 'Low'], priority), 0), priority NULLS FIRST
