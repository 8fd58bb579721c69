-- Each list run's tables with their ancestors up to 50 steps away.
WITH RECURSIVE links AS {{links}},
reached(run_id, table_name, steps) AS (
    SELECT run_id, table_name, 0 FROM {{requested_names}} WHERE run_type = 'SYNC_TABLES'
    UNION SELECT run_id, parent, steps + 1 FROM reached JOIN links ON child = table_name WHERE steps < 50
)
SELECT run_id, table_name, min(steps) AS distance FROM reached GROUP BY ALL
