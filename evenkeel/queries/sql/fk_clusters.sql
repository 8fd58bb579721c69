-- The connected groups of active tables, ranked by mean priority.
WITH RECURSIVE active AS {{active_config}},
directed AS (
    FROM {{links}} WHERE child IN (SELECT table_name FROM active) AND parent IN (SELECT table_name FROM active)
),
links AS (SELECT child AS table_name, parent AS other FROM directed UNION SELECT parent, child FROM directed),
spread(table_name, origin) AS (
    SELECT table_name, table_name FROM active
    UNION SELECT other, origin FROM spread JOIN links USING (table_name) WHERE origin < other
),
members AS (
    SELECT table_name, cluster_name, count(*) OVER same_cluster AS cluster_size,
           (sum(priority) OVER same_cluster)::DOUBLE / count(*) OVER same_cluster AS avg_priority
    FROM active JOIN (SELECT table_name, min(origin) AS cluster_name FROM spread GROUP BY ALL) USING (table_name)
    WINDOW same_cluster AS (PARTITION BY cluster_name)
)
SELECT *, dense_rank() OVER (ORDER BY avg_priority, cluster_name) AS cluster_rank FROM members
