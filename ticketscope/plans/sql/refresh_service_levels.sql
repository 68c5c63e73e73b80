-- SLA compliance per team and priority of the tickets in their latest known state, bad ones left out.
WITH u AS (
  SELECT * FROM ticket_updates QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY changed_at DESC, update_id DESC) = 1),
c AS (
  SELECT t.ticket_id, t.sla_hours, coalesce(u.engineer_id, t.engineer_id) AS engineer_id,
         regexp_replace(t.priority, '^\s+|\s+$', '', 'g') AS p,
         regexp_replace(CASE WHEN u.ticket_id IS NULL THEN t.status ELSE u.status END, '^\s+|\s+$', '', 'g') AS s,
         CASE WHEN u.ticket_id IS NULL THEN t.resolution_hours WHEN u.status = 'Closed' THEN u.resolution_hours END AS h
  FROM (SELECT DISTINCT * FROM tickets) t LEFT JOIN u ON t.ticket_id = u.ticket_id),
k AS (
  SELECT *, list_position(['critical', 'high', 'medium', 'low'], lower(p)) AS priority_at, lower(s) = 'closed' AS closed
  FROM c WHERE lower(s) IN ('open', 'in progress', 'closed') AND (lower(s) <> 'closed' OR h IS NOT NULL)),
g AS (
  SELECT e.team, priority_at, count(*) AS n, count(*) FILTER (WHERE closed) AS closed,
         count(*) FILTER (WHERE closed AND h <= sla_hours) AS met
  FROM k LEFT JOIN support_engineers e ON k.engineer_id = e.engineer_id
  WHERE priority_at IS NOT NULL GROUP BY e.team, priority_at)
SELECT team, (['Critical', 'High', 'Medium', 'Low'])[priority_at] AS priority, n::BIGINT AS tickets,
       closed::BIGINT AS closed_tickets, met::BIGINT AS met_sla,
       ((20000 * met + closed) // (2 * nullif(closed, 0)))::DOUBLE / 100 AS compliance_pct
FROM g ORDER BY team NULLS FIRST, priority_at
