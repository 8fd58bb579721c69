-- The last ten runs with their successful and failed tables.
SELECT run_id, run_type, h.start_date, total_tables, count(*) FILTER (status = 'SUCCESS') AS tables_success,
       count(*) FILTER (status = 'FAILED') AS tables_failed
FROM run_header h LEFT JOIN run_log USING (run_id)
GROUP BY ALL ORDER BY run_id DESC LIMIT 10
