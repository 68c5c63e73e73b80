-- Mean rating with counts of satisfied and dissatisfied feedback rows.
SELECT ((200 * sum(rating) + count(rating)) // (2 * nullif(count(rating), 0)))::DOUBLE / 100 AS avg_csat_score,
       count(*)::BIGINT AS total_feedback,
       count(*) FILTER (WHERE rating >= 4)::BIGINT AS satisfied_customers,
       count(*) FILTER (WHERE rating <= 2)::BIGINT AS dissatisfied_customers
FROM customer_feedback
