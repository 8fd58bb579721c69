-- The tables of side A with an ancestor that is its own ancestor.
WITH RECURSIVE links AS {{links_within_a}},
lineage(child, ancestor) AS (
    SELECT child, parent FROM links
    UNION SELECT l.child, e.parent FROM lineage l JOIN links e ON e.child = l.ancestor
)
SELECT DISTINCT child AS table_name FROM lineage
WHERE ancestor IN (SELECT child FROM lineage WHERE child = ancestor)
