-- The key of each table of side A, and its source.
SELECT table_name,
       CASE WHEN key_type = 'P' THEN 'PRIMARY' WHEN key_type = 'U' THEN 'UNIQUE'
            WHEN len(key_columns) > 0 THEN 'CONFIGURED' ELSE 'NONE' END AS key_source,
       key_name,
       CASE WHEN key_source <> 'NONE' THEN array_to_string(coalesce(column_names, key_columns), ',') END AS key_list
FROM dict_tables LEFT JOIN {{declared_keys}} USING (table_name, side) LEFT JOIN sync_config USING (table_name)
WHERE side = 'A'
