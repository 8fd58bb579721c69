-- Each table's latest real outcome, last success and failures since.
WITH tries AS (
    SELECT *, row_number() OVER newest_first AS age,
           count(*) FILTER (status LIKE 'SUCCESS%') OVER newest_first AS later_successes
    FROM run_log WHERE run_id IN (SELECT run_id FROM run_header WHERE dry_run = 'N')
    WINDOW newest_first AS (PARTITION BY table_name ORDER BY start_date DESC, log_id DESC)
)
SELECT table_name, max(run_id) FILTER (age = 1) AS last_run_id, max(status) FILTER (age = 1) AS last_status,
       max(error_message) FILTER (age = 1) AS last_error,
       max(start_date) FILTER (status LIKE 'SUCCESS%') AS last_success,
       count(*) FILTER (status = 'FAILED' AND later_successes = 0) AS failures_since,
       last_status IN ('FAILED', 'IN_PROGRESS') AS needs_rerun
FROM tries GROUP BY table_name
