-- The values of side A that break each limit of a narrower target.
SELECT 'BUYER' AS table_name, unnest(['FULL_NAME', 'NOTES', 'EMAIL']) AS column_name, count(*) AS row_count,
       unnest([count(*) FILTER (strlen(full_name) > 20), count(*) FILTER (strlen(notes) > 4000),
               count(*) FILTER (email IS NULL)]) AS lost_rows
FROM buyer_a
UNION ALL
SELECT 'PURCHASE', unnest(['STATUS', 'BUYER_ID', 'PLACED_AT', 'AMOUNT']), count(*),
       unnest([count(*) FILTER (strlen(status) > 5),
               count(*) FILTER (buyer_id NOT BETWEEN -2147483648 AND 2147483647),
               count(*) FILTER (epoch_us(placed_at) % 1000000 <> 0), count(*) FILTER (abs(amount) >= 10000)])
FROM purchase_a
UNION ALL
SELECT 'PURCHASE_LINE', 'QUANTITY', count(*), count(*) FILTER (abs(quantity) >= 1000 OR quantity % 0.1 <> 0)
FROM purchase_line_a
