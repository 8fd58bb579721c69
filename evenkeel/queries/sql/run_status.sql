-- The log of the latest run over everything, in the order of processing.
SELECT log_id, run_id, h.start_date AS run_start, dry_run,
       row_number() OVER (ORDER BY cluster_no NULLS FIRST, cluster_order NULLS LAST, log_id) AS list_order,
       table_name, status, inserted_a_to_b, inserted_b_to_a, updated_a_to_b, updated_b_to_a, error_message
FROM run_log JOIN run_header h USING (run_id)
WHERE run_id = (SELECT max(run_id) FROM run_header WHERE run_type = 'SYNC_ALL')
