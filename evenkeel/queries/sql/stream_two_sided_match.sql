-- Each journal key with both sides' current caption.
WITH per_key AS (
    SELECT terminal, event_code,
           first(caption ORDER BY received_at DESC, caption DESC NULLS LAST) FILTER (side = 'A') AS caption_a,
           first(caption ORDER BY received_at DESC, caption DESC NULLS LAST) FILTER (side = 'B') AS caption_b,
           count(*) FILTER (side = 'A') AS rows_a, count(*) FILTER (side = 'B') AS rows_b
    FROM event_journal GROUP BY ALL
)
SELECT terminal, event_code,
       CASE WHEN rows_a = 0 THEN 'MISSING_IN_A' WHEN rows_b = 0 THEN 'MISSING_IN_B'
            WHEN caption_a IS DISTINCT FROM caption_b THEN 'DIVERGENT' ELSE 'IDENTICAL' END AS state,
       caption_a, caption_b, rows_a, rows_b
FROM per_key
