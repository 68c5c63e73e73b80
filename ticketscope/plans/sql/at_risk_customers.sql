-- Customer groups whose rounded mean rating is below 3.0; lowest first, top 10.
WITH g AS (
  SELECT c.customer_name, c.industry, c.subscription_plan,
         count(*)::BIGINT AS feedback_count,
         ((200 * sum(f.rating) + count(f.rating)) // (2 * nullif(count(f.rating), 0)))::DOUBLE / 100 AS avg_csat,
         count(*) FILTER (WHERE f.rating <= 2)::BIGINT AS bad_ratings
  FROM customer_feedback f
  JOIN tickets t ON f.ticket_id = t.ticket_id
  JOIN customers c ON t.customer_id = c.customer_id
  GROUP BY c.customer_name, c.industry, c.subscription_plan)
SELECT * FROM g WHERE avg_csat < 3.0
ORDER BY avg_csat, customer_name NULLS FIRST, industry NULLS FIRST, subscription_plan NULLS FIRST
LIMIT 10
