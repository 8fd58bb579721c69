-- The canonical text and digests of every purchase.
SELECT side, purchase_id,
       concat_ws('~~', purchase_id, buyer_id, strftime(placed_at, '%Y-%m-%d %H:%M:%S.%f') || '000', status,
                 CASE WHEN amount IS NULL THEN '<NULL>' WHEN amount = 0 THEN '0'
                      ELSE if(amount < 0, '-', '') || rtrim(trim(abs(amount)::VARCHAR, '0'), '.') END) AS row_text,
       upper(sha256(purchase_id::VARCHAR)) AS pk_hash_key, upper(sha256(row_text)) AS row_hash
FROM (SELECT 'A' AS side, * FROM purchase_a UNION ALL SELECT 'B', * FROM purchase_b)
