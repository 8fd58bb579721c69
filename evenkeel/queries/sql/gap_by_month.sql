-- The months and statuses whose purchase counts differ.
WITH counts AS (
    SELECT date_trunc('month', placed_at)::DATE AS month_start, status,
           count(*) FILTER (side = 'A') AS rows_a, count(*) FILTER (side = 'B') AS rows_b
    FROM (SELECT 'A' AS side, * FROM purchase_a UNION ALL SELECT 'B', * FROM purchase_b)
    GROUP BY ALL
)
SELECT *, rows_b - rows_a AS diff,
       (((abs(diff)::HUGEINT * 100000 // nullif(greatest(rows_a, rows_b), 0) + 5) // 10)::INTEGER
        * 0.01)::DECIMAL(5, 2) AS diff_pct
FROM counts WHERE rows_a <> rows_b
