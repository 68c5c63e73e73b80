-- Count and share of all tickets per stored priority; unknown spellings and NULL first.
WITH g AS (SELECT priority, count(*) AS n FROM tickets GROUP BY priority),
     t AS (SELECT sum(n) AS total FROM g)
SELECT priority, n::BIGINT AS ticket_count,
       ((20000 * n + total) // (2 * nullif(total, 0)))::DOUBLE / 100 AS percentage
FROM g, t
ORDER BY coalesce(list_position(['Critical', 'High', 'Medium', 'Low'], priority), 0), priority NULLS FIRST
