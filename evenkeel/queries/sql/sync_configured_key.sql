-- B's journal after a push of the keys that are unique on both sides.
WITH counted AS (
    SELECT *, count(*) FILTER (side = 'A') OVER same_key AS rows_a, count(*) FILTER (side = 'B') OVER same_key AS rows_b
    FROM event_journal WINDOW same_key AS (PARTITION BY terminal, event_code)
),
pushed AS (SELECT * FROM counted WHERE side = 'A' AND rows_a = 1 AND rows_b <= 1)
SELECT b.terminal, b.event_code, if(a.side IS NULL, b.caption, a.caption) AS caption,
       if(a.side IS NULL, b.logged_at, a.logged_at) AS logged_at, b.received_at,
       CASE WHEN b.rows_a > 1 OR b.rows_b > 1 THEN 'SET_ASIDE'
            WHEN a.side IS NOT NULL AND (a.caption, a.logged_at) IS DISTINCT FROM (b.caption, b.logged_at)
                THEN 'UPDATED'
            ELSE 'KEPT' END AS action
FROM counted b
LEFT JOIN pushed a ON a.terminal IS NOT DISTINCT FROM b.terminal AND a.event_code IS NOT DISTINCT FROM b.event_code
WHERE b.side = 'B'
UNION ALL
SELECT terminal, event_code, caption, logged_at, NULL, 'INSERTED' FROM pushed WHERE rows_b = 0
