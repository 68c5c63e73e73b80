-- Root cause and priority pairs with the most breaches among Closed tickets of known customers and products; top 15.
SELECT t.root_cause, t.priority, count(*)::BIGINT AS breach_count,
       ((20 * sum(t.resolution_hours - t.sla_hours) + count(*)) // (2 * count(*)))::DOUBLE / 10 AS avg_hours_over_sla,
       max(t.resolution_hours - t.sla_hours)::INTEGER AS worst_breach_hrs
FROM tickets t
WHERE t.status = 'Closed' AND t.resolution_hours > t.sla_hours
  AND t.customer_id IN (SELECT customer_id FROM customers)
  AND t.product_id IN (SELECT product_id FROM products)
GROUP BY t.root_cause, t.priority
ORDER BY breach_count DESC, root_cause NULLS FIRST, priority NULLS FIRST
LIMIT 15
