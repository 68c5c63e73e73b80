-- Unresolved tickets created at least seven days before today.
SELECT count(*)::BIGINT AS overdue_open_tickets
FROM tickets
WHERE status IN ('Open', 'In Progress') AND created_date <= current_date - INTERVAL 7 DAY
