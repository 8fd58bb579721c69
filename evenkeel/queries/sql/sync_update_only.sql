-- B's purchases after taking A's values for the keys that differ.
WITH differing AS (SELECT purchase_id FROM {{purchase_states}} WHERE state = 'DIFFERS')
SELECT a.* REPLACE (b.updated_date AS updated_date), true AS updated
FROM purchase_a a JOIN purchase_b b USING (purchase_id) SEMI JOIN differing USING (purchase_id)
UNION ALL
SELECT *, false FROM purchase_b ANTI JOIN differing USING (purchase_id)
