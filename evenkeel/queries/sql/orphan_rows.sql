-- The foreign key values without a parent on their own side.
WITH parents AS {{parent_keys}}
SELECT side, table_name, column_name, child_key, parent_id,
       EXISTS (FROM parents k WHERE k.parent_table = p.parent_table AND k.parent_id = p.parent_id) AS on_other_side
FROM {{pointers}} p ANTI JOIN parents USING (side, parent_table, parent_id)
WHERE parent_id IS NOT NULL
