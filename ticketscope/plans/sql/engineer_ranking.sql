-- Engineers ranked by Closed tickets resolved, overall and within their team.
WITH g AS (
  SELECT e.engineer_name, e.team, count(*)::BIGINT AS tickets_resolved,
         ((20 * sum(t.resolution_hours) + count(t.resolution_hours))
           // (2 * nullif(count(t.resolution_hours), 0)))::DOUBLE / 10 AS avg_resolution_hrs
  FROM tickets t JOIN support_engineers e ON t.engineer_id = e.engineer_id
  WHERE t.status = 'Closed'
  GROUP BY e.engineer_name, e.team)
SELECT engineer_name, team, tickets_resolved, avg_resolution_hrs,
       rank() OVER (ORDER BY tickets_resolved DESC)::BIGINT AS overall_rank,
       rank() OVER (PARTITION BY team ORDER BY tickets_resolved DESC)::BIGINT AS rank_within_team
FROM g
ORDER BY overall_rank, engineer_name NULLS FIRST, team NULLS FIRST
