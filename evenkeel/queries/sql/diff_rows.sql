-- The purchase lines that are one-sided or differ.
SELECT purchase_id, line_no,
       CASE state WHEN 'ONLY_A' THEN 'INSERT_TO_B' WHEN 'ONLY_B' THEN 'INSERT_TO_A' ELSE 'CONFLICT_CANDIDATE' END
           AS diff_type
FROM {{line_states}} WHERE state <> 'SAME'
