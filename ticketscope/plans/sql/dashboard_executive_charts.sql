-- Tickets by status, by priority and by creation month as one long table.
SELECT 'tickets_by_status' AS visual, status AS category, 'tickets' AS series, count(*)::DOUBLE AS value
FROM tickets GROUP BY status
UNION ALL
SELECT 'tickets_by_priority', priority, 'tickets', count(*)::DOUBLE FROM tickets GROUP BY priority
UNION ALL
SELECT 'tickets_by_month', strftime(created_date, '%Y-%m'), 'tickets', count(*)::DOUBLE FROM tickets GROUP BY 2
