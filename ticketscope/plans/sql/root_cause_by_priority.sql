-- Cross-tab of causes by the four priorities, with a row total.
SELECT root_cause,
       count(*) FILTER (WHERE priority = 'Critical')::BIGINT AS critical,
       count(*) FILTER (WHERE priority = 'High')::BIGINT AS high,
       count(*) FILTER (WHERE priority = 'Medium')::BIGINT AS medium,
       count(*) FILTER (WHERE priority = 'Low')::BIGINT AS low,
       count(*)::BIGINT AS total
FROM tickets GROUP BY root_cause ORDER BY critical DESC, root_cause NULLS FIRST
