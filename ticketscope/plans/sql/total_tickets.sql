-- Number of ticket rows, repeats and NULLs included.
SELECT count(*)::BIGINT AS total_tickets FROM tickets
