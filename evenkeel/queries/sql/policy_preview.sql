-- What each policy would write to the purchases.
WITH policies AS (
    SELECT *, unnest(['INSERT', 'UPDATE', 'INSERT_UPDATE']) AS sync_mode, 'PURCHASE' AS table_name
    FROM (VALUES ('A_TO_B', 'DIRECTION_FORCED', 'A'), ('B_TO_A', 'DIRECTION_FORCED', 'B'),
                 ('BIDIRECTIONAL', 'SOURCE_A_WINS', 'A'), ('BIDIRECTIONAL', 'SOURCE_B_WINS', 'B'),
                 ('BIDIRECTIONAL', 'ERROR_ON_CONFLICT', NULL)) p(sync_direction, resolution, resolved_side)
)
SELECT sync_direction, resolution, sync_mode, resolved_side,
       if(sync_mode <> 'UPDATE' AND sync_direction <> 'B_TO_A', only_a, 0) AS inserted_a_to_b,
       if(sync_mode <> 'UPDATE' AND sync_direction <> 'A_TO_B', only_b, 0) AS inserted_b_to_a,
       if(sync_mode <> 'INSERT' AND resolved_side = 'A', differing, 0) AS updated_a_to_b,
       if(sync_mode <> 'INSERT' AND resolved_side = 'B', differing, 0) AS updated_b_to_a,
       if(sync_direction = 'BIDIRECTIONAL', differing, 0) AS conflict_count
FROM policies JOIN {{twin_counts}} USING (table_name)
