-- Every buyer key as ONLY_A, ONLY_B, DIFFERS or SAME. The stamp is compared separately.
SELECT buyer_id,
       CASE WHEN b.buyer_id IS NULL THEN 'ONLY_A'
            WHEN a.buyer_id IS NULL THEN 'ONLY_B'
            WHEN (a.full_name, a.email, a.sponsor_id, a.credit_limit, a.notes, a.badge) IS DISTINCT FROM
                 (b.full_name, b.email, b.sponsor_id, b.credit_limit, b.notes, b.badge) THEN 'DIFFERS'
            ELSE 'SAME' END AS state,
       a.created_date IS DISTINCT FROM b.created_date AS restamped
FROM buyer_a a FULL JOIN buyer_b b USING (buyer_id)
