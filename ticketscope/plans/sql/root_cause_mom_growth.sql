-- Month-over-month change of incidents per cause against the cause's previous month present.
WITH g AS (SELECT root_cause, strftime(created_date, '%Y-%m') AS month, count(*)::BIGINT AS incident_count
           FROM tickets GROUP BY 1, 2),
l AS (SELECT *, lag(incident_count) OVER (PARTITION BY root_cause ORDER BY month NULLS FIRST) AS prev_count FROM g)
SELECT root_cause, month, incident_count, prev_count,
       (sign(incident_count - prev_count)
         * ((2 * abs(incident_count - prev_count) * 10000 + prev_count) // (2 * nullif(prev_count, 0))))::DOUBLE / 100 AS growth_pct
FROM l ORDER BY root_cause NULLS FIRST, month NULLS FIRST
