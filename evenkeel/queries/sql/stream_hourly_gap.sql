-- The journal's counts, gap and late rows per hour of event time.
WITH counts AS (
    SELECT date_trunc('hour', logged_at) AS hour_start, count(*) FILTER (side = 'A') AS rows_a,
           count(*) FILTER (side = 'B') AS rows_b,
           count(*) FILTER (received_at > logged_at + INTERVAL 1 HOUR) AS late_rows
    FROM event_journal GROUP BY ALL
)
SELECT hour_start, rows_a, rows_b, rows_b - rows_a AS diff,
       (((abs(diff)::HUGEINT * 100000 // nullif(greatest(rows_a, rows_b), 0) + 5) // 10)::INTEGER
        * 0.01)::DECIMAL(5, 2) AS diff_pct,
       late_rows
FROM counts
