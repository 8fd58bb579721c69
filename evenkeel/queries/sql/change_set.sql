-- The line changes under "B wins", as full rows.
SELECT a.*, 'INSERT_TO_B' AS diff_type, 'A_TO_B' AS direction
FROM purchase_line_a a ANTI JOIN purchase_line_b USING (purchase_id, line_no)
UNION ALL
SELECT b.*, if(state = 'ONLY_B', 'INSERT_TO_A', 'UPDATE_TO_A'), 'B_TO_A'
FROM purchase_line_b b JOIN {{line_states}} USING (purchase_id, line_no)
WHERE state <> 'SAME'
