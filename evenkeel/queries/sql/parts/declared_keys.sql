-- Per table and side, the enabled primary key, else the first enabled unique key by name.
SELECT table_name, side, k.key_type, k.key_name, k.column_names
FROM (SELECT table_name, side, unnest(key_defs) AS k FROM dict_tables)
WHERE k.is_enabled
QUALIFY row_number() OVER (PARTITION BY table_name, side ORDER BY k.key_type <> 'P', k.key_name) = 1
