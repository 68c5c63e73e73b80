-- Fixes after which the same customer had the same problem with the same product again within 30 days.
WITH t AS (
  SELECT DISTINCT * FROM tickets
  WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND root_cause IS NOT NULL),
f AS (
  SELECT a.ticket_id, a.customer_id, a.product_id, a.root_cause, min(b.created_date) - a.resolved_date AS days
  FROM t a LEFT JOIN t b
    ON a.customer_id = b.customer_id AND a.product_id = b.product_id AND a.root_cause = b.root_cause
   AND a.ticket_id <> b.ticket_id AND b.created_date BETWEEN a.resolved_date + 1 AND a.resolved_date + 30
  WHERE a.status = 'Closed' AND a.resolved_date IS NOT NULL
  GROUP BY a.ticket_id, a.customer_id, a.product_id, a.root_cause, a.resolved_date)
SELECT product_id, root_cause, count(*)::BIGINT AS fixes, count(days)::BIGINT AS failed_fixes,
       ((20000 * count(days) + count(*)) // (2 * count(*)))::DOUBLE / 100 AS failure_rate_pct,
       ((20 * sum(days) + count(days)) // (2 * nullif(count(days), 0)))::DOUBLE / 10 AS avg_days_to_return,
       count(DISTINCT CASE WHEN days IS NOT NULL THEN customer_id END)::BIGINT AS affected_customers
FROM f GROUP BY product_id, root_cause
ORDER BY product_id, root_cause
