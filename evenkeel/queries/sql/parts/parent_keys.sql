-- The keys that foreign keys can point to, on each side.
SELECT 'A' AS side, 'BUYER' AS parent_table, buyer_id AS parent_id FROM buyer_a
UNION ALL SELECT 'B', 'BUYER', buyer_id FROM buyer_b
UNION ALL SELECT 'A', 'PURCHASE', purchase_id FROM purchase_a
UNION ALL SELECT 'B', 'PURCHASE', purchase_id FROM purchase_b
