-- Each requested name with the sides that have it.
SELECT run_id, r.table_name, first_position,
       CASE WHEN a.side IS NULL AND b.side IS NULL THEN 'MISSING_IN_BOTH' WHEN a.side IS NULL THEN 'MISSING_IN_A'
            WHEN b.side IS NULL THEN 'MISSING_IN_B' ELSE 'SYNCABLE' END AS presence,
       a.num_rows AS num_rows_a, b.num_rows AS num_rows_b
FROM {{requested_names}} r
LEFT JOIN dict_tables a ON a.table_name = r.table_name AND a.side = 'A'
LEFT JOIN dict_tables b ON b.table_name = r.table_name AND b.side = 'B'
