-- Every purchase key as ONLY_A, ONLY_B, DIFFERS or SAME. The stamp is compared separately.
SELECT purchase_id,
       CASE WHEN b.purchase_id IS NULL THEN 'ONLY_A'
            WHEN a.purchase_id IS NULL THEN 'ONLY_B'
            WHEN (a.buyer_id, a.placed_at, a.status, a.amount) IS DISTINCT FROM
                 (b.buyer_id, b.placed_at, b.status, b.amount) THEN 'DIFFERS'
            ELSE 'SAME' END AS state,
       a.updated_date IS DISTINCT FROM b.updated_date AS restamped
FROM purchase_a a FULL JOIN purchase_b b USING (purchase_id)
