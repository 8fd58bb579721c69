-- The foreign keys of shared tables that differ between the sides.
WITH defs AS (
    SELECT table_name, side, unnest(fk_defs, max_depth := 2)
    FROM dict_tables WHERE table_name IN (SELECT table_name FROM dict_tables GROUP BY ALL HAVING count(*) = 2)
)
SELECT table_name, fk_name,
       CASE WHEN b.side IS NULL THEN 'ONLY_A' WHEN a.side IS NULL THEN 'ONLY_B'
            WHEN a.parent_table <> b.parent_table OR a.column_names <> b.column_names THEN 'OTHER_TARGET'
            WHEN a.is_enabled <> b.is_enabled THEN 'ENABLED_DIFFERS'
            WHEN a.is_deferrable <> b.is_deferrable THEN 'DEFERRABLE_DIFFERS' END AS drift,
       a.parent_table AS parent_a, b.parent_table AS parent_b
FROM (FROM defs WHERE side = 'A') a FULL JOIN (FROM defs WHERE side = 'B') b USING (table_name, fk_name)
WHERE drift IS NOT NULL
