-- B's purchases once all of A's have been merged in.
SELECT a.* REPLACE (b.updated_date AS updated_date) FROM purchase_a a LEFT JOIN purchase_b b USING (purchase_id)
UNION ALL
SELECT * FROM purchase_b ANTI JOIN purchase_a USING (purchase_id)
