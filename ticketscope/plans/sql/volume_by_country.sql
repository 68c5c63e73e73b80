-- Tickets, mean hours and mean rating per customer country; every feedback row of a ticket counts.
SELECT c.country,
       count(*)::BIGINT AS total_tickets,
       ((20 * sum(t.resolution_hours) + count(t.resolution_hours))
         // (2 * nullif(count(t.resolution_hours), 0)))::DOUBLE / 10 AS avg_resolution_hrs,
       ((200 * sum(f.rating) + count(f.rating)) // (2 * nullif(count(f.rating), 0)))::DOUBLE / 100 AS avg_csat
FROM tickets t
JOIN customers c ON t.customer_id = c.customer_id
LEFT JOIN customer_feedback f ON f.ticket_id = t.ticket_id
GROUP BY c.country
ORDER BY total_tickets DESC, country NULLS FIRST
