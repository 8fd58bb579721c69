-- B's buyers after receiving those that its new purchases name.
SELECT buyer_id, full_name, email, sponsor_id, credit_limit, notes, badge, created_date, portal_visits,
       false AS backfilled
FROM buyer_b
UNION ALL
SELECT buyer_id, full_name, email, sponsor_id, credit_limit, notes, badge, NULL, NULL, true
FROM buyer_a ANTI JOIN buyer_b USING (buyer_id)
WHERE buyer_id IN (SELECT buyer_id FROM purchase_a ANTI JOIN purchase_b USING (purchase_id))
