-- What readers see between an abandoned run and its restart, and at the end.
SELECT table_name, 'A' AS side, input_a AS rows_after_crash, all_keys AS rows_final, only_b AS rows_changed,
       0::BIGINT AS keys_differing
FROM {{twin_counts}}
UNION ALL
SELECT table_name, 'B', input_b, all_keys, only_a + differing, 0 FROM {{twin_counts}}
