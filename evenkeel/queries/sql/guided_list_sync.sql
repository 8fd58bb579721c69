-- An exchange of missing rows for a typed list that also names an unknown table.
SELECT table_name, 'SYNCABLE' AS presence, only_a + only_b AS planned_inserts, only_a AS inserted_a_to_b,
       only_b AS inserted_b_to_a, differing AS conflict_count, all_keys AS rows_a, all_keys AS rows_b,
       'ALIGNED' AS verdict
FROM {{twin_counts}}
UNION ALL
SELECT 'NO_SUCH_TABLE', 'MISSING_IN_BOTH', 0, 0, 0, 0, 0, 0, 'ALIGNED'
