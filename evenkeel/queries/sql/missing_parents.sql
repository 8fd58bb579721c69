-- The direct parents that new lines need and side B lacks.
WITH parents AS {{parent_keys}}
SELECT parent_table, parent_id, count(*) AS waiting_rows,
       if(count(a.side) > 0, 'PARENT_BACKFILLED', 'PARENT_BACKFILL_FAILED') AS issue_type
FROM {{new_line_parents}}
ANTI JOIN (FROM parents WHERE side = 'B') USING (parent_table, parent_id)
LEFT JOIN (FROM parents WHERE side = 'A') a USING (parent_table, parent_id)
GROUP BY parent_table, parent_id
