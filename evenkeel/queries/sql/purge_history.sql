-- What a retention of 90 days removes from and keeps of each history table.
WITH kept_runs AS (SELECT run_id FROM run_log WHERE start_date >= TIMESTAMP '2025-10-03'),
dated AS (
    SELECT 'conflict_log' AS table_name, resolved_date AS day, false AS needed FROM conflict_log
    UNION ALL SELECT 'run_log', start_date, false FROM run_log
    UNION ALL SELECT 'run_header', start_date, run_id IN (FROM kept_runs) FROM run_header
)
SELECT table_name, count(*) FILTER (NOT kept) AS rows_removed, count(*) FILTER (kept) AS rows_kept,
       min(day) FILTER (kept) AS oldest_kept
FROM (SELECT unnest(['conflict_log', 'run_log', 'run_header']) AS table_name)
LEFT JOIN (SELECT *, needed OR day >= TIMESTAMP '2025-10-03' AS kept FROM dated) USING (table_name)
GROUP BY ALL
