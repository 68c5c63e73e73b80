-- Customer names hit by the same cause at least five times; top 20.
SELECT c.customer_name, t.root_cause, count(*)::BIGINT AS recurrence_count,
       min(t.created_date) AS first_occurrence, max(t.created_date) AS latest_occurrence,
       datediff('day', min(t.created_date), max(t.created_date))::BIGINT AS days_span
FROM tickets t JOIN customers c ON t.customer_id = c.customer_id
GROUP BY c.customer_name, t.root_cause
HAVING count(*) >= 5
ORDER BY recurrence_count DESC, customer_name NULLS FIRST, root_cause NULLS FIRST
LIMIT 20
