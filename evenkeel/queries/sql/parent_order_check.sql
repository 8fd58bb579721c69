-- Each table's place in a run against that of its parents.
SELECT c.run_id, c.table_name, min(c.cluster_order) AS child_order, max(p.cluster_order) AS last_parent_order,
       last_parent_order < child_order AS in_order
FROM run_log c
JOIN {{links}} ON child = c.table_name AND child <> parent
JOIN run_log p ON p.run_id = c.run_id AND p.table_name = parent
WHERE c.cluster_order IS NOT NULL AND p.cluster_order IS NOT NULL
GROUP BY c.run_id, c.table_name
