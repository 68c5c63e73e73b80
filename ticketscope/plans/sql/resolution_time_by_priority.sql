-- Mean (2 places), fastest and slowest hours of Closed tickets per stored priority.
SELECT priority,
       ((200 * sum(resolution_hours) + count(resolution_hours))
         // (2 * nullif(count(resolution_hours), 0)))::DOUBLE / 100 AS avg_resolution_hours,
       min(resolution_hours)::INTEGER AS fastest_hours,
       max(resolution_hours)::INTEGER AS slowest_hours
FROM tickets WHERE status = 'Closed' GROUP BY priority
ORDER BY coalesce(list_position(['Critical', 'High', 'Medium', 'Low'], priority), 0), priority NULLS FIRST
