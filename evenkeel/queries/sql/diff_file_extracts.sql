-- The line differences with both remarks, taken from the original tables.
SELECT purchase_id, line_no,
       CASE state WHEN 'ONLY_A' THEN 'INSERT_TO_B' WHEN 'ONLY_B' THEN 'INSERT_TO_A' ELSE 'CONFLICT_CANDIDATE' END
           AS diff_type,
       a.remark AS remark_a, b.remark AS remark_b
FROM {{line_states}}
LEFT JOIN purchase_line_a a USING (purchase_id, line_no)
LEFT JOIN purchase_line_b b USING (purchase_id, line_no)
WHERE state <> 'SAME'
