-- The enabled foreign keys of side A.
SELECT table_name AS child, fk.parent_table AS parent, fk.is_deferrable
FROM (SELECT table_name, unnest(fk_defs) AS fk FROM dict_tables WHERE side = 'A')
WHERE fk.is_enabled
