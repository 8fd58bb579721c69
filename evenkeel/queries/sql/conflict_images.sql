-- The conflict log of the three keyed twins. Images are spelled out so that decimals keep their scale.
WITH buyers AS (SELECT 'A' AS side, * FROM buyer_a UNION ALL BY NAME SELECT 'B' AS side, * FROM buyer_b),
purchases AS (SELECT 'A' AS side, * FROM purchase_a UNION ALL SELECT 'B', * FROM purchase_b),
lines AS (SELECT 'A' AS side, * FROM purchase_line_a UNION ALL SELECT 'B', * FROM purchase_line_b),
images AS (
    SELECT 'BUYER' AS table_name, 'SOURCE_A_WINS' AS resolution_strategy, 'A' AS resolved_side, side,
           buyer_id::VARCHAR AS key_text, 'BUYER_ID=' || buyer_id AS pk_display,
           printf('{"BUYER_ID":%d,"FULL_NAME":%s,"EMAIL":%s,"SPONSOR_ID":%s,"CREDIT_LIMIT":%s}',
                  buyer_id, to_json(full_name)::VARCHAR, coalesce(to_json(email)::VARCHAR, 'null'),
                  coalesce(sponsor_id::VARCHAR, 'null'), coalesce(credit_limit::VARCHAR, 'null')) AS image
    FROM buyers JOIN {{buyer_states}} USING (buyer_id) WHERE state = 'DIFFERS'
    UNION ALL
    SELECT 'PURCHASE', 'ERROR_ON_CONFLICT', NULL, side, purchase_id::VARCHAR, 'PURCHASE_ID=' || purchase_id,
           printf('{"PURCHASE_ID":%d,"BUYER_ID":%d,"PLACED_AT":"%s","STATUS":%s,"AMOUNT":%s}',
                  purchase_id, buyer_id, strftime(placed_at, '%Y-%m-%dT%H:%M:%S.%f'), to_json(status)::VARCHAR,
                  coalesce(amount::VARCHAR, 'null'))
    FROM purchases JOIN {{purchase_states}} USING (purchase_id) WHERE state = 'DIFFERS'
    UNION ALL
    SELECT 'PURCHASE_LINE', 'DIRECTION_FORCED', 'B', side, purchase_id || '~~' || line_no,
           'PURCHASE_ID=' || purchase_id || ', LINE_NO=' || line_no,
           printf('{"PURCHASE_ID":%d,"LINE_NO":%d,"ARTICLE_ID":%d,"QUANTITY":%s,"UNIT_PRICE":%s,'
                      || '"RECIPIENT_ID":%s,"REMARK":%s}',
                  purchase_id, line_no, article_id, quantity::VARCHAR, unit_price::VARCHAR,
                  coalesce(recipient_id::VARCHAR, 'null'), coalesce(to_json(remark)::VARCHAR, 'null'))
    FROM lines JOIN {{line_states}} USING (purchase_id, line_no) WHERE state = 'DIFFERS'
)
SELECT table_name, upper(sha256(key_text)) AS pk_hash_key, pk_display, max(image) FILTER (side = 'A') AS value_a,
       max(image) FILTER (side = 'B') AS value_b, resolution_strategy, resolved_side
FROM images GROUP BY ALL
