-- Every foreign key value of the keyed twins, null or not, with the row that holds it.
WITH buyers AS (SELECT 'A' AS side, buyer_id, sponsor_id FROM buyer_a
                UNION ALL SELECT 'B', buyer_id, sponsor_id FROM buyer_b),
purchases AS (SELECT 'A' AS side, * FROM purchase_a UNION ALL SELECT 'B', * FROM purchase_b),
lines AS (SELECT 'A' AS side, * FROM purchase_line_a UNION ALL SELECT 'B', * FROM purchase_line_b)
SELECT side, 'BUYER' AS table_name, 'SPONSOR_ID' AS column_name, buyer_id::VARCHAR AS child_key,
       'BUYER' AS parent_table, sponsor_id AS parent_id
FROM buyers
UNION ALL
SELECT side, 'PURCHASE', 'BUYER_ID', purchase_id::VARCHAR, 'BUYER', buyer_id FROM purchases
UNION ALL
SELECT side, 'PURCHASE_LINE', 'PURCHASE_ID', purchase_id || ',' || line_no, 'PURCHASE', purchase_id FROM lines
UNION ALL
SELECT side, 'PURCHASE_LINE', 'RECIPIENT_ID', purchase_id || ',' || line_no, 'BUYER', recipient_id FROM lines
