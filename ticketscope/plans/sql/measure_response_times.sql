-- Minutes to the first response and SLA compliance by the clock, per priority and channel.
WITH e AS (
  SELECT o.ticket_id, o.opened_at, o.channel, min(u.changed_at) AS responded_at, min(u.changed_at) FILTER (WHERE u.status = 'Closed') AS closed_at
  FROM (SELECT DISTINCT * FROM ticket_openings) o JOIN ticket_updates u ON u.ticket_id = o.ticket_id AND u.changed_at >= o.opened_at
  GROUP BY o.ticket_id, o.opened_at, o.channel),
w AS (
  SELECT t.priority, e.channel, (epoch_us(responded_at) - epoch_us(opened_at)) // 60000000 AS minutes,
         closed_at, epoch_us(closed_at) - epoch_us(opened_at) <= 3600000000 * t.sla_hours AS met
  FROM e JOIN (SELECT DISTINCT * FROM tickets) t ON t.ticket_id = e.ticket_id)
SELECT priority, channel, count(*)::BIGINT AS responded_tickets, quantile_disc(minutes, 0.5)::BIGINT AS median_response_minutes,
       quantile_disc(minutes, 0.9)::BIGINT AS p90_response_minutes, count(closed_at)::BIGINT AS resolved_tickets,
       count(*) FILTER (WHERE met)::BIGINT AS met_sla, count(*) FILTER (WHERE NOT met)::BIGINT AS breached_sla
FROM w GROUP BY priority, channel ORDER BY priority NULLS FIRST, channel NULLS FIRST
