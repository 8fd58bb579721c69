-- How often each shared column differs among the keys that both sides have.
WITH layouts AS (
    SELECT 'BUYER' AS table_name,
           unnest(['full_name', 'email', 'sponsor_id', 'credit_limit', 'notes', 'badge', 'created_date']) AS name
    UNION ALL SELECT 'PURCHASE', unnest(['buyer_id', 'placed_at', 'status', 'amount', 'updated_date'])
    UNION ALL SELECT 'PURCHASE_LINE', unnest(['article_id', 'quantity', 'unit_price', 'recipient_id', 'remark'])
),
pairs AS (
    SELECT 'BUYER' AS table_name, [buyer_id] AS row_key, to_json(a) AS row_a, to_json(b) AS row_b
    FROM buyer_a a JOIN buyer_b b USING (buyer_id)
    UNION ALL
    SELECT 'PURCHASE', [purchase_id], to_json(a), to_json(b) FROM purchase_a a JOIN purchase_b b USING (purchase_id)
    UNION ALL
    SELECT 'PURCHASE_LINE', [purchase_id, line_no], to_json(a), to_json(b)
    FROM purchase_line_a a JOIN purchase_line_b b USING (purchase_id, line_no)
),
cells AS (
    SELECT table_name, name, row_key, (row_a ->> name) AS a, (row_b ->> name) AS b,
           count(*) FILTER ((row_a ->> name) IS DISTINCT FROM (row_b ->> name))
               OVER (PARTITION BY table_name, row_key) AS causes
    FROM layouts LEFT JOIN pairs USING (table_name)
)
SELECT table_name, upper(name) AS column_name, count(row_key) AS matched_rows,
       count(*) FILTER (a IS DISTINCT FROM b) AS differing_rows,
       count(*) FILTER ((a IS NULL) <> (b IS NULL)) AS null_on_one_side,
       count(*) FILTER (a IS DISTINCT FROM b AND causes = 1) AS sole_cause_rows
FROM cells GROUP BY ALL
