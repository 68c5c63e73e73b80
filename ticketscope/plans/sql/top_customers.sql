-- Customer groups (name, industry, plan) raising the most tickets, any status; top 10.
SELECT c.customer_name, c.industry, c.subscription_plan,
       count(*)::BIGINT AS total_tickets,
       count(*) FILTER (WHERE t.status = 'Open')::BIGINT AS open_tickets,
       ((20 * sum(t.resolution_hours) + count(t.resolution_hours))
         // (2 * nullif(count(t.resolution_hours), 0)))::DOUBLE / 10 AS avg_resolution_hrs
FROM tickets t JOIN customers c ON t.customer_id = c.customer_id
GROUP BY c.customer_name, c.industry, c.subscription_plan
ORDER BY total_tickets DESC, customer_name NULLS FIRST, industry NULLS FIRST, subscription_plan NULLS FIRST
LIMIT 10
