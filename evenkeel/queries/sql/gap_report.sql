-- The shared tables whose counts differ or are unknown, largest gap first.
SELECT *,
       CASE WHEN num_rows_a IS NULL AND num_rows_b IS NULL THEN 'NO_STATS_BOTH'
            WHEN num_rows_a IS NULL THEN 'NO_STATS_A' WHEN num_rows_b IS NULL THEN 'NO_STATS_B'
            ELSE 'DIFF' END AS gap_flag,
       row_number() OVER (ORDER BY abs(diff) DESC NULLS LAST, table_name) AS report_order
FROM {{gap_scope}} WHERE diff IS DISTINCT FROM 0
