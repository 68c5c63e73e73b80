-- Incidents per stored cause with share of all tickets, mean hours and critical count.
WITH g AS (
  SELECT root_cause, count(*) AS n,
         ((20 * sum(resolution_hours) + count(resolution_hours))
           // (2 * nullif(count(resolution_hours), 0)))::DOUBLE / 10 AS avg_resolution_hrs,
         count(*) FILTER (WHERE priority = 'Critical')::BIGINT AS critical_count
  FROM tickets GROUP BY root_cause),
t AS (SELECT sum(n) AS total FROM g)
SELECT root_cause, n::BIGINT AS total_incidents,
       ((20000 * n + total) // (2 * total))::DOUBLE / 100 AS pct_of_total,
       avg_resolution_hrs, critical_count
FROM g, t ORDER BY total_incidents DESC, root_cause NULLS FIRST
