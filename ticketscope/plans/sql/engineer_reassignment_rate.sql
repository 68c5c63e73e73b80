-- Per engineer in the change feed: distinct tickets handled, tickets handed on to a different engineer, rate.
WITH e AS (
  SELECT * FROM ticket_updates WHERE engineer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY changed_at) = 1),
l AS (
  SELECT ticket_id, engineer_id,
         lag(engineer_id) OVER (PARTITION BY ticket_id ORDER BY changed_at, update_id) AS prev
  FROM e),
handed AS (
  SELECT prev AS engineer_id, count(DISTINCT ticket_id) AS n
  FROM l WHERE prev IS NOT NULL AND prev <> engineer_id GROUP BY prev),
handled AS (SELECT engineer_id, count(DISTINCT ticket_id) AS n FROM e GROUP BY engineer_id)
SELECT h.engineer_id, h.n::BIGINT AS tickets_handled, coalesce(d.n, 0)::BIGINT AS tickets_handed_off,
       ((20000 * coalesce(d.n, 0) + h.n) // (2 * h.n))::DOUBLE / 100 AS handoff_rate_pct
FROM handled h LEFT JOIN handed d ON h.engineer_id = d.engineer_id
ORDER BY h.engineer_id
