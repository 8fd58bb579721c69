-- The shared, lasting tables with both sides' statistics.
SELECT table_name, a.num_rows AS num_rows_a, b.num_rows AS num_rows_b, b.num_rows - a.num_rows AS diff,
       (((abs(diff)::HUGEINT * 100000 // nullif(greatest(num_rows_a, num_rows_b), 0) + 5) // 10)::INTEGER
        * 0.01)::DECIMAL(5, 2) AS diff_pct,
       a.last_analyzed AS last_analyzed_a, b.last_analyzed AS last_analyzed_b
FROM dict_tables a JOIN dict_tables b USING (table_name)
WHERE a.side = 'A' AND b.side = 'B' AND a.table_kind <> 'TEMPORARY' AND b.table_kind <> 'TEMPORARY'
