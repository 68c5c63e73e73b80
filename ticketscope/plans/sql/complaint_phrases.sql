-- Three neighbouring words in at least 20 comments of dissatisfied or satisfied customers.
WITH f AS (
  SELECT feedback_id, rating, regexp_extract_all(lower(comments), '[\p{L}\p{M}\p{Nd}]+') AS w
  FROM (SELECT DISTINCT * FROM customer_feedback) WHERE comments IS NOT NULL AND (rating <= 2 OR rating >= 4)),
p AS (
  SELECT feedback_id, rating, unnest(list_distinct([w[i] || ' ' || w[i + 1] || ' ' || w[i + 2] FOR i IN range(1, len(w) - 1)])) AS phrase FROM f),
g AS (SELECT phrase, count(*) FILTER (WHERE rating <= 2) AS bad, count(*) AS n FROM p GROUP BY phrase HAVING count(*) >= 20)
SELECT phrase, bad::BIGINT AS dissatisfied, (n - bad)::BIGINT AS satisfied, ((20000 * bad + n) // (2 * n))::DOUBLE / 100 AS dissatisfied_pct
FROM g ORDER BY phrase
