-- Share of distinct Closed tickets with at least one feedback row, per creation month.
WITH closed AS (SELECT DISTINCT ticket_id, strftime(created_date, '%Y-%m') AS month FROM tickets WHERE status = 'Closed'),
     rated AS (SELECT DISTINCT ticket_id FROM customer_feedback WHERE ticket_id IS NOT NULL)
SELECT month, count(*)::BIGINT AS closed_tickets,
       count(r.ticket_id)::BIGINT AS rated_tickets,
       ((20000 * count(r.ticket_id) + count(*)) // (2 * count(*)))::DOUBLE / 100 AS response_rate_pct
FROM closed c LEFT JOIN rated r ON c.ticket_id = r.ticket_id
GROUP BY month ORDER BY month NULLS FIRST
