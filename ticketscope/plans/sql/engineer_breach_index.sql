-- Breaches of each engineer against the number their tickets' priorities and causes let expect.
WITH t AS (
  SELECT DISTINCT * FROM tickets
  WHERE status = 'Closed' AND engineer_id IS NOT NULL AND resolution_hours IS NOT NULL AND sla_hours IS NOT NULL),
g AS (
  SELECT engineer_id, (resolution_hours > sla_hours)::INT AS breach,
         avg((resolution_hours > sla_hours)::INT) OVER (PARTITION BY priority, root_cause) AS rate
  FROM t),
s AS (SELECT engineer_id, count(*) AS n, sum(breach) AS breaches, fsum(rate) AS expected FROM g GROUP BY engineer_id)
SELECT s.engineer_id, e.engineer_name, e.team, n::BIGINT AS closed_tickets, breaches::BIGINT AS breaches,
       expected AS expected_breaches, breaches / nullif(expected, 0) AS breach_index
FROM s LEFT JOIN support_engineers e ON s.engineer_id = e.engineer_id
ORDER BY s.engineer_id
