-- Pairs of causes that hit the same customer in the same week, against the number to expect by chance.
WITH h AS (
  SELECT DISTINCT customer_id, lower(regexp_replace(root_cause, '^\s+|\s+$', '', 'g')) AS cause, date_trunc('week', created_date)::DATE AS week
  FROM tickets WHERE customer_id IS NOT NULL AND root_cause IS NOT NULL AND created_date IS NOT NULL),
p AS (
  SELECT a.cause AS cause_a, b.cause AS cause_b, count(*) AS n, count(DISTINCT a.customer_id) AS customers
  FROM h a JOIN h b ON a.customer_id = b.customer_id AND a.week = b.week AND a.cause < b.cause GROUP BY ALL HAVING count(*) >= 20),
c AS (SELECT customer_id, cause, count(*) AS n FROM h GROUP BY ALL),
x AS (
  SELECT a.cause AS cause_a, b.cause AS cause_b, sum(a.n * b.n) / (SELECT (max(week) - min(week)) // 7 + 1 FROM h) AS expected
  FROM c a JOIN c b ON a.customer_id = b.customer_id AND a.cause < b.cause GROUP BY ALL)
SELECT p.cause_a, p.cause_b, p.n::BIGINT AS weeks_together, p.customers::BIGINT AS customers, x.expected AS expected_weeks, p.n / x.expected AS lift
FROM p JOIN x ON p.cause_a = x.cause_a AND p.cause_b = x.cause_b ORDER BY p.cause_a, p.cause_b
