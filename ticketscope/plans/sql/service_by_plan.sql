-- Closed-ticket service level per subscription plan, quickest first.
SELECT c.subscription_plan,
       count(*)::BIGINT AS total_tickets,
       ((20 * sum(t.resolution_hours) + count(t.resolution_hours))
         // (2 * nullif(count(t.resolution_hours), 0)))::DOUBLE / 10 AS avg_resolution_hrs,
       ((20000 * count(*) FILTER (WHERE t.resolution_hours <= t.sla_hours) + count(*))
         // (2 * count(*)))::DOUBLE / 100 AS sla_compliance_pct,
       ((200 * sum(f.rating) + count(f.rating)) // (2 * nullif(count(f.rating), 0)))::DOUBLE / 100 AS avg_csat
FROM tickets t
JOIN customers c ON t.customer_id = c.customer_id
LEFT JOIN customer_feedback f ON f.ticket_id = t.ticket_id
WHERE t.status = 'Closed'
GROUP BY c.subscription_plan
ORDER BY avg_resolution_hrs NULLS FIRST, subscription_plan NULLS FIRST
