-- The journal entries whose number of copies differs between the sides.
SELECT terminal, event_code, caption, logged_at, count(*) FILTER (side = 'A') AS rows_a,
       count(*) FILTER (side = 'B') AS rows_b, rows_b - rows_a AS diff
FROM event_journal GROUP BY terminal, event_code, caption, logged_at HAVING rows_a <> rows_b
