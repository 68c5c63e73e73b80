-- Product-limit estimate of the share of tickets unresolved after so many hours, per priority.
WITH t AS (
  SELECT priority, status = 'Closed' AS resolved,
         CASE WHEN status = 'Closed' THEN resolution_hours ELSE 24 * ((SELECT max(created_date) FROM tickets) - created_date) END AS hours
  FROM (SELECT DISTINCT * FROM tickets) WHERE status IN ('Closed', 'Open', 'In Progress')),
g AS (SELECT priority, hours, count(*) AS n, count(*) FILTER (WHERE resolved) AS resolved FROM t WHERE hours IS NOT NULL GROUP BY priority, hours),
r AS (SELECT *, sum(n) OVER (PARTITION BY priority ORDER BY hours DESC) AS at_risk FROM g)
SELECT priority, hours::INT AS hours, at_risk::BIGINT AS at_risk, resolved::BIGINT AS resolved,
       product(1 - resolved / at_risk) OVER (PARTITION BY priority ORDER BY hours) AS unresolved_share
FROM r WHERE resolved > 0 ORDER BY priority NULLS FIRST, hours
