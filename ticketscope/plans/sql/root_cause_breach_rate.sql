-- Breach rate of Closed tickets per stored cause.
SELECT root_cause, count(*)::BIGINT AS total_tickets,
       count(*) FILTER (WHERE resolution_hours > sla_hours)::BIGINT AS sla_breaches,
       ((20000 * count(*) FILTER (WHERE resolution_hours > sla_hours) + count(*)) // (2 * count(*)))::DOUBLE / 100 AS breach_rate_pct,
       ((20 * sum(resolution_hours) + count(resolution_hours))
         // (2 * nullif(count(resolution_hours), 0)))::DOUBLE / 10 AS avg_resolution_hrs
FROM tickets WHERE status = 'Closed'
GROUP BY root_cause ORDER BY breach_rate_pct DESC NULLS LAST, root_cause NULLS FIRST
