-- The purchases that are one-sided or differ, by a comparison of all rows.
SELECT purchase_id,
       CASE state WHEN 'ONLY_A' THEN 'INSERT_TO_B' WHEN 'ONLY_B' THEN 'INSERT_TO_A' ELSE 'CONFLICT_CANDIDATE' END
           AS diff_type
FROM {{purchase_states}} WHERE state <> 'SAME'
