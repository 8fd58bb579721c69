-- The differences that real runs logged, per day and table.
SELECT resolved_date::DATE AS logged_day, table_name,
       count(*) FILTER (resolution_strategy = 'ERROR_ON_CONFLICT') AS unresolved,
       count(*) FILTER (resolution_strategy IN ('SOURCE_A_WINS', 'SOURCE_B_WINS')) AS resolved,
       count(*) FILTER (resolution_strategy = 'DIRECTION_FORCED') AS forced
FROM conflict_log JOIN run_header USING (run_id) WHERE dry_run = 'N' GROUP BY ALL
