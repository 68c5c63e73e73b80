-- Engineers holding each team's three highest distinct resolved counts.
WITH g AS (
  SELECT e.engineer_name, e.team, count(*)::BIGINT AS tickets_resolved,
         ((20 * sum(t.resolution_hours) + count(t.resolution_hours))
           // (2 * nullif(count(t.resolution_hours), 0)))::DOUBLE / 10 AS avg_resolution_hrs
  FROM tickets t JOIN support_engineers e ON t.engineer_id = e.engineer_id
  WHERE t.status = 'Closed'
  GROUP BY e.engineer_name, e.team),
r AS (SELECT *, dense_rank() OVER (PARTITION BY team ORDER BY tickets_resolved DESC)::BIGINT AS team_rank FROM g)
SELECT * FROM r WHERE team_rank <= 3
ORDER BY team NULLS FIRST, team_rank, engineer_name NULLS FIRST
