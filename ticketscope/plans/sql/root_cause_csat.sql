-- Mean rating and dissatisfaction of rated tickets per cause, worst first.
SELECT t.root_cause, count(*)::BIGINT AS feedback_count,
       ((200 * sum(f.rating) + count(f.rating)) // (2 * nullif(count(f.rating), 0)))::DOUBLE / 100 AS avg_csat,
       count(*) FILTER (WHERE f.rating <= 2)::BIGINT AS dissatisfied_count,
       ((20000 * count(*) FILTER (WHERE f.rating <= 2) + count(*)) // (2 * count(*)))::DOUBLE / 100 AS dissatisfaction_rate_pct
FROM tickets t JOIN customer_feedback f ON f.ticket_id = t.ticket_id
GROUP BY t.root_cause ORDER BY avg_csat NULLS FIRST, root_cause NULLS FIRST
