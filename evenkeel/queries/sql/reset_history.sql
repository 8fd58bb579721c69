-- The inventory before and after a reset.
SELECT 'sync_config' AS table_name, count(*) AS rows_before, 0::BIGINT AS rows_after FROM sync_config
UNION ALL SELECT 'run_header', count(*), 0 FROM run_header
UNION ALL SELECT 'run_log', count(*), 0 FROM run_log
UNION ALL SELECT 'conflict_log', count(*), 0 FROM conflict_log
