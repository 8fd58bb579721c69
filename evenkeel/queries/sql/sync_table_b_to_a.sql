-- A's purchases after a merge from B that leaves the stamp alone.
SELECT b.* REPLACE (a.updated_date AS updated_date),
       CASE state WHEN 'ONLY_B' THEN 'INSERTED' WHEN 'DIFFERS' THEN 'UPDATED' ELSE 'KEPT' END AS action
FROM purchase_b b JOIN {{purchase_states}} USING (purchase_id) LEFT JOIN purchase_a a USING (purchase_id)
UNION ALL
SELECT *, 'KEPT' FROM purchase_a ANTI JOIN purchase_b USING (purchase_id)
