-- The counters and volumes after a run of the four twins under the stored configuration.
WITH config AS {{active_config}},
stored AS (
    SELECT 'BUYER' AS table_name, 'A' AS side, to_json(t) AS cells FROM buyer_a t
    UNION ALL SELECT 'BUYER', 'B', to_json(t) FROM buyer_b t
    UNION ALL SELECT 'PURCHASE', 'A', to_json(t) FROM purchase_a t
    UNION ALL SELECT 'PURCHASE', 'B', to_json(t) FROM purchase_b t
    UNION ALL SELECT 'PURCHASE_LINE', 'A', to_json(t) FROM purchase_line_a t
    UNION ALL SELECT 'PURCHASE_LINE', 'B', to_json(t) FROM purchase_line_b t
    UNION ALL SELECT 'EVENT_JOURNAL', side, to_json(t) FROM event_journal t
),
twins AS (
    SELECT config.*, [lower(name) FOR name IN coalesce(declared, key_columns)] AS match_key, shared,
           [name FOR name IN shared IF NOT list_contains(excluded_columns, upper(name))] AS compared
    FROM (VALUES
        ('BUYER', ['buyer_id'],
         ['buyer_id', 'full_name', 'email', 'sponsor_id', 'credit_limit', 'notes', 'badge', 'created_date']),
        ('PURCHASE', ['purchase_id'], ['purchase_id', 'buyer_id', 'placed_at', 'status', 'amount', 'updated_date']),
        ('PURCHASE_LINE', ['purchase_id', 'line_no'],
         ['purchase_id', 'line_no', 'article_id', 'quantity', 'unit_price', 'recipient_id', 'remark']),
        ('EVENT_JOURNAL', NULL, ['terminal', 'event_code', 'caption', 'logged_at', 'received_at'])
    ) layouts(table_name, declared, shared)
    JOIN config USING (table_name)
),
per_key AS (
    SELECT table_name, [cells ->> name FOR name IN match_key] AS key_values,
           count(*) FILTER (side = 'A') AS a, count(*) FILTER (side = 'B') AS b,
           count(DISTINCT [cells ->> name FOR name IN compared]) AS versions
    FROM stored JOIN twins USING (table_name)
    GROUP BY ALL
),
found AS (
    SELECT table_name, sync_direction, sync_mode, conflict_strategy,
           len(match_key) > 0 AND list_has_all(shared, match_key) AND count(*) FILTER (a > 1 OR b > 1) = 0 AS runs,
           count(*) FILTER (b = 0) AS only_a, count(*) FILTER (a = 0) AS only_b,
           count(*) FILTER (versions > 1) AS differing,
           coalesce(sum(a), 0)::BIGINT AS input_a, coalesce(sum(b), 0)::BIGINT AS input_b,
           if(sync_direction = 'BIDIRECTIONAL', conflict_strategy, sync_direction) AS decided_by
    FROM twins LEFT JOIN per_key USING (table_name)
    GROUP BY table_name, sync_direction, sync_mode, conflict_strategy, match_key, shared
),
written AS (
    SELECT *,
           if(runs AND sync_mode <> 'UPDATE' AND sync_direction <> 'B_TO_A', only_a, 0) AS inserted_a_to_b,
           if(runs AND sync_mode <> 'UPDATE' AND sync_direction <> 'A_TO_B', only_b, 0) AS inserted_b_to_a,
           if(runs AND sync_mode <> 'INSERT' AND decided_by IN ('A_TO_B', 'SOURCE_A_WINS'), differing, 0)
               AS updated_a_to_b,
           if(runs AND sync_mode <> 'INSERT' AND decided_by IN ('B_TO_A', 'SOURCE_B_WINS'), differing, 0)
               AS updated_b_to_a,
           if(runs AND sync_direction = 'BIDIRECTIONAL', differing, 0) AS conflict_count
    FROM found
)
SELECT table_name,
       CASE WHEN NOT runs THEN 'EXCLUDED' WHEN conflict_count > 0 THEN 'SUCCESS_WITH_CONFLICTS' ELSE 'SUCCESS' END
           AS status,
       inserted_a_to_b, inserted_b_to_a, updated_a_to_b, updated_b_to_a, conflict_count,
       input_a + inserted_b_to_a AS rows_a, input_b + inserted_a_to_b AS rows_b
FROM written
