-- Headline figures for every setting of the plan, team and priority slicers; each ticket and feedback row counts once.
WITH f AS (
  SELECT ticket_id, sum(rating) AS rating_sum, count(rating) AS rating_n
  FROM (SELECT DISTINCT * FROM customer_feedback) GROUP BY ticket_id),
t AS (
  SELECT c.subscription_plan, e.team, t.priority, t.status, t.resolution_hours AS h, t.sla_hours, f.rating_sum, f.rating_n
  FROM (SELECT DISTINCT * FROM tickets) t
  LEFT JOIN customers c ON t.customer_id = c.customer_id
  LEFT JOIN support_engineers e ON t.engineer_id = e.engineer_id
  LEFT JOIN f ON t.ticket_id = f.ticket_id),
g AS (
  SELECT subscription_plan, team, priority, grouping(subscription_plan) = 1 AS all_plans, grouping(team) = 1 AS all_teams,
         grouping(priority) = 1 AS all_priorities, count(*) AS n, count(*) FILTER (WHERE status = 'Open') AS opened,
         count(*) FILTER (WHERE status = 'Closed') AS closed,
         count(*) FILTER (WHERE status = 'Closed' AND h <= sla_hours) AS met,
         count(*) FILTER (WHERE status = 'Closed' AND h > sla_hours) AS breached,
         sum(h) FILTER (WHERE status = 'Closed') AS hours, count(h) FILTER (WHERE status = 'Closed') AS hours_n,
         sum(rating_sum) AS ratings, sum(rating_n) AS ratings_n
  FROM t GROUP BY CUBE (subscription_plan, team, priority))
SELECT subscription_plan, team, priority, all_plans, all_teams, all_priorities,
       n::BIGINT AS total_tickets, opened::BIGINT AS open_tickets, breached::BIGINT AS sla_breaches,
       ((20000 * met + closed) // (2 * nullif(closed, 0)))::DOUBLE / 100 AS sla_compliance_pct,
       ((200 * hours + hours_n) // (2 * nullif(hours_n, 0)))::DOUBLE / 100 AS avg_resolution_hours,
       ((200 * ratings + ratings_n) // (2 * nullif(ratings_n, 0)))::DOUBLE / 100 AS avg_csat
FROM g
ORDER BY all_plans, all_teams, all_priorities, subscription_plan NULLS FIRST, team NULLS FIRST, priority NULLS FIRST
