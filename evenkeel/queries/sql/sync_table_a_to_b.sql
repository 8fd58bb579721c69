-- B's lines after a push from A.
SELECT a.*, CASE state WHEN 'ONLY_A' THEN 'INSERTED' WHEN 'DIFFERS' THEN 'UPDATED' ELSE 'KEPT' END AS action
FROM purchase_line_a a JOIN {{line_states}} USING (purchase_id, line_no)
UNION ALL
SELECT *, 'KEPT' FROM purchase_line_b ANTI JOIN purchase_line_a USING (purchase_id, line_no)
