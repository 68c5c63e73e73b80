-- Count and share of all tickets per stored status; half-away-from-zero rounding on the exact quotient.
WITH g AS (SELECT status, count(*) AS n FROM tickets GROUP BY status),
     t AS (SELECT sum(n) AS total FROM g)
SELECT status, n::BIGINT AS ticket_count,
       ((20000 * n + total) // (2 * nullif(total, 0)))::DOUBLE / 100 AS percentage
FROM g, t
ORDER BY ticket_count DESC, status NULLS FIRST
