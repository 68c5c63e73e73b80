-- Every state of each ticket in the change feed, with the period in which it held.
WITH e AS (
  SELECT ticket_id, changed_at AS valid_from, status, engineer_id FROM (SELECT DISTINCT * FROM ticket_updates)
  QUALIFY row_number() OVER (PARTITION BY ticket_id, changed_at ORDER BY update_id DESC) = 1),
s AS (
  SELECT * FROM e UNION ALL
  SELECT ticket_id, opened_at, 'Open', NULL FROM (SELECT DISTINCT ticket_id, opened_at FROM ticket_openings) o
  WHERE opened_at < (SELECT min(valid_from) FROM e WHERE e.ticket_id = o.ticket_id)),
c AS (
  SELECT * FROM s WINDOW w AS (PARTITION BY ticket_id ORDER BY valid_from)
  QUALIFY row_number() OVER w = 1
    OR status IS DISTINCT FROM lag(status) OVER w OR engineer_id IS DISTINCT FROM lag(engineer_id) OVER w)
SELECT ticket_id, status, engineer_id, valid_from, lead(valid_from) OVER (PARTITION BY ticket_id ORDER BY valid_from) AS valid_to FROM c
