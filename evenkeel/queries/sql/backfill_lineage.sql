-- The ancestors that new lines need on side B, by their shortest distance.
WITH RECURSIVE copyable AS (
    SELECT parent_table, parent_id FROM {{parent_keys}} GROUP BY ALL HAVING max(side) = 'A'
),
steps AS (
    SELECT table_name, try_cast(child_key AS BIGINT) AS row_id, parent_table, parent_id
    FROM {{pointers}} SEMI JOIN copyable USING (parent_table, parent_id)
    WHERE side = 'A' AND table_name <> 'PURCHASE_LINE'
),
paths(table_name, row_id, visited) AS (
    SELECT DISTINCT parent_table, parent_id, [parent_table || parent_id]
    FROM {{new_line_parents}} SEMI JOIN copyable USING (parent_table, parent_id)
    UNION ALL
    SELECT parent_table, parent_id, list_append(visited, parent_table || parent_id)
    FROM paths JOIN steps USING (table_name, row_id)
    WHERE NOT list_contains(visited, parent_table || parent_id)
)
SELECT table_name, row_id, min(len(visited))::INTEGER AS distance FROM paths GROUP BY ALL
