-- Every buyer with its state and both sides' name and email.
SELECT buyer_id,
       CASE s.state WHEN 'ONLY_A' THEN 'MISSING_IN_B' WHEN 'ONLY_B' THEN 'MISSING_IN_A'
                    WHEN 'SAME' THEN 'IDENTICAL' ELSE 'DIVERGENT' END AS state,
       a.full_name AS full_name_a, b.full_name AS full_name_b, a.email AS email_a, b.email AS email_b
FROM {{buyer_states}} s LEFT JOIN buyer_a a USING (buyer_id) LEFT JOIN buyer_b b USING (buyer_id)
