-- How each column of the active shared tables is treated.
SELECT table_name, column_name,
       CASE WHEN a IS NULL OR b IS NULL THEN 'ONE_SIDED'
            WHEN unsupported_a THEN 'UNSUPPORTED'
            WHEN list_contains(match_key, column_name) THEN 'KEY'
            WHEN list_contains(excluded_columns, column_name) THEN 'EXCLUDED'
            WHEN a.data_type IN ('CLOB', 'NCLOB', 'BLOB') THEN 'LARGE_VALUE'
            ELSE 'VALUE' END AS treatment
FROM {{configured_tables}} JOIN {{column_pairs}} USING (table_name)
WHERE on_a AND on_b AND enabled = 'Y' AND sync_direction <> 'DISABLED'
