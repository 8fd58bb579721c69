-- The issues of all configured tables.
WITH tables AS {{configured_tables}},
per_column AS (
    SELECT table_name, column_name, list_contains(match_key, column_name) AS in_key,
           CASE WHEN a IS NULL THEN 'MISSING_IN_A'
                WHEN b IS NULL THEN 'MISSING_IN_B'
                WHEN unsupported_a OR unsupported_b THEN 'UNSUPPORTED_TYPE'
                WHEN a.data_type <> b.data_type THEN 'TYPE_MISMATCH'
                WHEN (a.data_length, a.data_precision, a.data_scale) IS DISTINCT FROM
                     (b.data_length, b.data_precision, b.data_scale) THEN 'LENGTH_MISMATCH'
                WHEN a.is_nullable <> b.is_nullable THEN 'NULLABLE_MISMATCH' END AS issue_type
    FROM tables JOIN {{column_pairs}} USING (table_name)
    WHERE on_a AND on_b AND match_key IS NOT NULL
)
SELECT table_name, NULL::VARCHAR AS column_name,
       CASE WHEN NOT on_a THEN 'MISSING_IN_A' WHEN NOT on_b THEN 'MISSING_IN_B' ELSE 'PK_MISSING' END AS issue_type,
       'BLOCKING' AS severity
FROM tables WHERE NOT on_a OR NOT on_b OR match_key IS NULL
UNION ALL
SELECT table_name, NULL, 'PK_MISMATCH', CASE WHEN key_of_b IS NULL THEN 'WARNING' ELSE 'BLOCKING' END
FROM tables WHERE on_a AND on_b AND match_key IS NOT NULL AND match_key IS DISTINCT FROM key_of_b
UNION ALL
SELECT table_name, column_name, issue_type,
       CASE WHEN issue_type = 'NULLABLE_MISMATCH' THEN 'WARNING'
            WHEN in_key OR issue_type IN ('TYPE_MISMATCH', 'LENGTH_MISMATCH') THEN 'BLOCKING'
            ELSE 'WARNING' END
FROM per_column WHERE issue_type IS NOT NULL
