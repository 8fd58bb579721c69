-- The counters of two successive runs; only unresolved conflicts outlive the first.
SELECT 1 AS run_no, table_name, only_a AS inserted_a_to_b, only_b AS inserted_b_to_a,
       if(table_name = 'BUYER', differing, 0) AS updated_a_to_b,
       if(table_name = 'PURCHASE_LINE', differing, 0) AS updated_b_to_a, differing AS conflict_count
FROM {{twin_counts}}
UNION ALL
SELECT 2, table_name, 0, 0, 0, 0, if(table_name = 'PURCHASE', differing, 0) FROM {{twin_counts}}
