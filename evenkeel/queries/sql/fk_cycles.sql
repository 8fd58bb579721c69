-- The trapped tables of side A with their cluster and whether its cycles can be deferred.
WITH RECURSIVE directed AS {{links_within_a}},
links AS (SELECT child AS table_name, parent AS other FROM directed UNION SELECT parent, child FROM directed),
spread(table_name, origin) AS (
    SELECT table_name, table_name FROM dict_tables WHERE side = 'A'
    UNION SELECT other, origin FROM spread JOIN links USING (table_name) WHERE origin < other
),
members AS (
    SELECT *, count(*) OVER (PARTITION BY cluster_name) AS cluster_size,
           table_name IN (SELECT child FROM directed WHERE NOT is_deferrable) AS rigid
    FROM (SELECT table_name, min(origin) AS cluster_name FROM spread GROUP BY ALL)
)
SELECT table_name, cluster_name, cluster_size,
       row_number() OVER (PARTITION BY cluster_name ORDER BY table_name) AS cycle_order,
       if(bool_or(rigid) OVER (PARTITION BY cluster_name), 'FK_CYCLE_HANDLED_BY_DISABLE', 'FK_CYCLE_DEFERRABLE')
           AS issue_type
FROM members SEMI JOIN {{trapped_tables}} USING (table_name)
