-- The lines and their enrolled ancestors, all pushed to B with no column excluded.
SELECT table_name, if(table_name = 'PURCHASE_LINE', 'REQUESTED', 'ENROLLED') AS origin, run_order,
       'A_TO_B' AS sync_direction, only_a AS inserted_a_to_b, differing_with_stamps AS updated_a_to_b,
       all_keys AS rows_b
FROM {{twin_counts}}
