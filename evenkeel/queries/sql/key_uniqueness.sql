-- Rows, distinct keys and null keys of four candidate keys on each side.
WITH lines AS (SELECT 'A' AS side, * FROM purchase_line_a UNION ALL SELECT 'B', * FROM purchase_line_b),
candidates AS (
    SELECT *, unnest(['A', 'B']) AS side
    FROM (VALUES ('BUYER', 'EMAIL'), ('PURCHASE_LINE', 'PURCHASE_ID,LINE_NO'),
                 ('PURCHASE_LINE', 'PURCHASE_ID,ARTICLE_ID'), ('EVENT_JOURNAL', 'TERMINAL,EVENT_CODE')
         ) c(table_name, key_list)
),
key_values AS (
    SELECT 'EMAIL' AS key_list, 'A' AS side, [email] AS parts FROM buyer_a
    UNION ALL SELECT 'EMAIL', 'B', [email] FROM buyer_b
    UNION ALL SELECT 'PURCHASE_ID,LINE_NO', side, [purchase_id, line_no]::VARCHAR[] FROM lines
    UNION ALL SELECT 'PURCHASE_ID,ARTICLE_ID', side, [purchase_id, article_id]::VARCHAR[] FROM lines
    UNION ALL SELECT 'TERMINAL,EVENT_CODE', side, [terminal, event_code] FROM event_journal
)
SELECT table_name, key_list, side, count(parts) AS row_count, count(DISTINCT parts) AS distinct_keys,
       count(*) FILTER (list_count(parts) < len(parts)) AS null_key_rows, row_count = distinct_keys AS is_unique
FROM candidates LEFT JOIN key_values USING (key_list, side)
GROUP BY table_name, key_list, side
