-- A push to B that stops at refused purchases, and the run that completes it.
WITH tables AS (
    SELECT *, refused AND run_order > 1 AS left_over
    FROM (SELECT *, {{purchases_refused}} AS refused FROM {{twin_counts}})
)
SELECT 1 AS run_no, table_name, if(left_over, 'FAILED', 'SUCCESS') AS status,
       if(left_over, 0, only_a) AS inserted_a_to_b, if(left_over, 0, differing) AS updated_a_to_b,
       if(left_over, input_b, all_keys) AS rows_b, if(refused, 'PARTIAL', 'SUCCESS') AS run_status
FROM tables WHERE NOT (refused AND table_name = 'PURCHASE_LINE')
UNION ALL
SELECT 2, table_name, 'SUCCESS', if(left_over, only_a, 0), if(left_over, differing, 0), all_keys, 'SUCCESS'
FROM tables
