-- Mean rating and dissatisfaction per creation month of the rated ticket.
SELECT strftime(t.created_date, '%Y-%m') AS month,
       count(*)::BIGINT AS feedback_count,
       ((200 * sum(f.rating) + count(f.rating)) // (2 * nullif(count(f.rating), 0)))::DOUBLE / 100 AS avg_csat,
       count(*) FILTER (WHERE f.rating <= 2)::BIGINT AS dissatisfied_count,
       ((20000 * count(*) FILTER (WHERE f.rating <= 2) + count(*)) // (2 * count(*)))::DOUBLE / 100 AS dissatisfaction_rate_pct
FROM customer_feedback f JOIN tickets t ON f.ticket_id = t.ticket_id
GROUP BY 1 ORDER BY month NULLS FIRST
