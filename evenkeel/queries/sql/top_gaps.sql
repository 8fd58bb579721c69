-- The 50 largest gaps that pass the masks, the volume ceiling and the minimum percentage.
SELECT table_name, num_rows_a, num_rows_b, diff, diff_pct,
       (row_number() OVER (ORDER BY abs(diff) DESC, table_name))::INTEGER AS gap_rank
FROM {{gap_scope}}
WHERE diff <> 0 AND NOT regexp_matches(upper(table_name), '^AUTHO|^TRANSACTION|LOG')
  AND greatest(num_rows_a, num_rows_b) <= 500000 AND diff_pct >= 5
QUALIFY gap_rank <= 50
