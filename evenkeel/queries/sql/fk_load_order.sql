-- The longest chain of parents above each table of side A that is not trapped by a cycle.
WITH RECURSIVE links AS {{links_within_a}},
trapped AS {{trapped_tables}},
depths(table_name, depth) AS (
    SELECT table_name, 0 FROM dict_tables ANTI JOIN trapped USING (table_name) WHERE side = 'A'
    UNION SELECT child, depth + 1 FROM depths JOIN links ON parent = table_name
    WHERE child NOT IN (SELECT table_name FROM trapped)
)
SELECT table_name, (SELECT max(depth) FROM depths d WHERE d.table_name = t.table_name) AS load_level,
       (SELECT count(DISTINCT parent) FROM links WHERE child = t.table_name)::INTEGER AS parent_count
FROM dict_tables t WHERE side = 'A'
