-- Side B's foreign key violations before and after it is aligned with A.
WITH pointers AS {{pointers}},
parents AS {{parent_keys}},
aligned AS (
    FROM pointers QUALIFY row_number() OVER (PARTITION BY table_name, column_name, child_key ORDER BY side) = 1
),
earlier AS (
    SELECT column_name, child_key, parent_id FROM pointers ANTI JOIN parents USING (side, parent_table, parent_id)
    WHERE side = 'B' AND parent_id IS NOT NULL
),
later AS (
    SELECT column_name, child_key, parent_id FROM aligned ANTI JOIN parents USING (parent_table, parent_id)
    WHERE parent_id IS NOT NULL
),
added AS (FROM later EXCEPT FROM earlier)
SELECT table_name, column_name,
       (SELECT count(*) FROM earlier v WHERE v.column_name = k.column_name) AS violations_before,
       (SELECT count(*) FROM later v WHERE v.column_name = k.column_name) AS violations_after,
       (SELECT count(*) FROM added v WHERE v.column_name = k.column_name) AS new_violations,
       NOT EXISTS (FROM added) AS publishable
FROM (VALUES ('BUYER', 'SPONSOR_ID'), ('PURCHASE', 'BUYER_ID'), ('PURCHASE_LINE', 'PURCHASE_ID'),
             ('PURCHASE_LINE', 'RECIPIENT_ID')) k(table_name, column_name)
