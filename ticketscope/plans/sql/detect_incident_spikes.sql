-- Days with more tickets of a product and cause than three standard deviations above the 28 days before.
WITH t AS (
  SELECT product_id, lower(regexp_replace(root_cause, '^\s+|\s+$', '', 'g')) AS root_cause, created_date AS day, customer_id
  FROM (SELECT DISTINCT * FROM tickets) WHERE product_id IS NOT NULL AND root_cause IS NOT NULL AND created_date IS NOT NULL),
g AS (SELECT product_id, root_cause, day, count(*) AS n, count(DISTINCT customer_id) AS customers FROM t GROUP BY product_id, root_cause, day),
b AS (
  SELECT a.product_id, a.root_cause, a.day, a.n, a.customers, coalesce(sum(b.n), 0)::HUGEINT AS total, coalesce(sum(b.n * b.n), 0)::HUGEINT AS squares
  FROM g a LEFT JOIN g b ON a.product_id = b.product_id AND a.root_cause = b.root_cause AND b.day BETWEEN a.day - 28 AND a.day - 1
  WHERE a.n >= 5 AND a.day >= (SELECT min(day) FROM t) + 28
  GROUP BY ALL)
SELECT product_id, root_cause, day, n::BIGINT AS tickets, total / 28 AS expected_tickets, customers::BIGINT AS affected_customers
FROM b WHERE 28 * n > total AND (28 * n - total) * (28 * n - total) > 9 * (28 * squares - total * total)
ORDER BY product_id, root_cause, day
