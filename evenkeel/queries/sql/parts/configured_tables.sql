-- Each configured table with where it exists, the key it is matched on, and side B's declared key.
SELECT c.*,
       c.table_name IN (SELECT table_name FROM dict_tables WHERE side = 'A') AS on_a,
       c.table_name IN (SELECT table_name FROM dict_tables WHERE side = 'B') AS on_b,
       coalesce(a.column_names, CASE WHEN len(c.key_columns) > 0 THEN c.key_columns END) AS match_key,
       b.column_names AS key_of_b
FROM sync_config c
LEFT JOIN {{declared_keys}} a ON a.table_name = c.table_name AND a.side = 'A'
LEFT JOIN {{declared_keys}} b ON b.table_name = c.table_name AND b.side = 'B'
