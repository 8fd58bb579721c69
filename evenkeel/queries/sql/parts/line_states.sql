-- Every purchase line key as ONLY_A, ONLY_B, DIFFERS or SAME.
SELECT purchase_id, line_no,
       CASE WHEN b.purchase_id IS NULL THEN 'ONLY_A'
            WHEN a.purchase_id IS NULL THEN 'ONLY_B'
            WHEN (a.article_id, a.quantity, a.unit_price, a.recipient_id, a.remark) IS DISTINCT FROM
                 (b.article_id, b.quantity, b.unit_price, b.recipient_id, b.remark) THEN 'DIFFERS'
            ELSE 'SAME' END AS state
FROM purchase_line_a a FULL JOIN purchase_line_b b USING (purchase_id, line_no)
