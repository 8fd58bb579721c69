-- The exact row counts of the four twins.
WITH counts AS (
    SELECT table_name, input_a AS rows_a, input_b AS rows_b FROM {{twin_counts}}
    UNION ALL SELECT 'EVENT_JOURNAL', count(*) FILTER (side = 'A'), count(*) FILTER (side = 'B') FROM event_journal
)
SELECT *, rows_b - rows_a AS diff,
       (((abs(diff)::HUGEINT * 100000 // nullif(greatest(rows_a, rows_b), 0) + 5) // 10)::INTEGER
        * 0.01)::DECIMAL(5, 2) AS diff_pct,
       CASE sign(diff) WHEN 0 THEN 'ALIGNED' WHEN 1 THEN 'B_MORE' ELSE 'A_MORE' END AS verdict
FROM counts
