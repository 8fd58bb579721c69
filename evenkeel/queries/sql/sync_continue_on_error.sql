-- A push to B in which only the purchases can fail.
WITH tables AS (
    SELECT *, refused AND table_name = 'PURCHASE' AS failed
    FROM (SELECT *, {{purchases_refused}} AS refused FROM {{twin_counts}})
)
SELECT table_name, if(failed, 'FAILED', 'SUCCESS') AS status, if(failed, 0, only_a) AS inserted_a_to_b,
       if(failed, 0, differing) AS updated_a_to_b, if(failed, input_b, all_keys) AS rows_b,
       if(refused, 'PARTIAL', 'SUCCESS') AS run_status,
       CASE WHEN failed THEN (
           SELECT 'WriteRefused: side B refuses to write PURCHASE: ' || count(*) || ' rows break STATUS MAX_CHARS 5'
           FROM purchase_a p JOIN {{purchase_states}} USING (purchase_id)
           WHERE state <> 'SAME' AND length(p.status) > 5
       ) END AS error_message
FROM tables
