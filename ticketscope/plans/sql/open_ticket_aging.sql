-- Unresolved tickets by stored priority and age band at 2024-12-31.
WITH t AS (
  SELECT priority, created_date, datediff('day', created_date, DATE '2024-12-31') AS age
  FROM tickets
  WHERE status IN ('Open', 'In Progress') AND created_date <= DATE '2024-12-31')
SELECT priority,
       CASE WHEN age <= 1 THEN '0-1' WHEN age <= 7 THEN '2-7' WHEN age <= 30 THEN '8-30'
            WHEN age <= 90 THEN '31-90' ELSE '91+' END AS age_band,
       count(*)::BIGINT AS open_tickets, min(created_date) AS oldest_created
FROM t GROUP BY 1, 2 ORDER BY priority NULLS FIRST, age_band
