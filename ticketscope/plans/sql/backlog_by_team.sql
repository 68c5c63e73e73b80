-- Unresolved tickets per team (NULL for unassigned or unknown engineers) and age band at 2024-12-31.
WITH t AS (
  SELECT t.priority, t.created_date, e.team, datediff('day', t.created_date, DATE '2024-12-31') AS age
  FROM tickets t LEFT JOIN support_engineers e ON t.engineer_id = e.engineer_id
  WHERE t.status IN ('Open', 'In Progress') AND t.created_date <= DATE '2024-12-31')
SELECT team,
       CASE WHEN age <= 1 THEN '0-1' WHEN age <= 7 THEN '2-7' WHEN age <= 30 THEN '8-30'
            WHEN age <= 90 THEN '31-90' ELSE '91+' END AS age_band,
       count(*)::BIGINT AS open_tickets,
       count(*) FILTER (WHERE priority = 'Critical')::BIGINT AS critical_open,
       min(created_date) AS oldest_created
FROM t GROUP BY 1, 2 ORDER BY team NULLS FIRST, age_band
