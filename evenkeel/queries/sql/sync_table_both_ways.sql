-- Both sides' buyers after A has won; unshared and excluded columns stay with their side.
WITH agreed AS (
    SELECT buyer_id, full_name, email, sponsor_id, credit_limit, notes, badge FROM buyer_a
    UNION ALL
    SELECT buyer_id, full_name, email, sponsor_id, credit_limit, notes, badge
    FROM buyer_b ANTI JOIN buyer_a USING (buyer_id)
)
SELECT 'A' AS side, agreed.*, created_date, risk_band, NULL::INTEGER AS portal_visits
FROM agreed LEFT JOIN buyer_a USING (buyer_id)
UNION ALL
SELECT 'B', agreed.*, created_date, NULL, portal_visits FROM agreed LEFT JOIN buyer_b USING (buyer_id)
