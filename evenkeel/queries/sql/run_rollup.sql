-- Every run's totals and the status that follows from them.
SELECT run_id, count(*) FILTER (l.status = 'SUCCESS') AS tables_success,
       count(*) FILTER (l.status = 'SUCCESS_WITH_CONFLICTS') AS tables_conflict,
       count(*) FILTER (l.status = 'FAILED') AS tables_failed,
       coalesce(sum(inserted_a_to_b + inserted_b_to_a + updated_a_to_b + updated_b_to_a), 0)::BIGINT AS total_writes,
       CASE WHEN h.end_date IS NULL THEN 'IN_PROGRESS'
            WHEN run_type = 'SYNC_TABLE' AND tables_excluded > 0 THEN 'FAILED'
            WHEN tables_failed > 0 AND tables_failed = total_tables - tables_excluded THEN 'FAILED'
            WHEN tables_failed > 0 THEN 'PARTIAL'
            WHEN tables_conflict > 0 THEN 'SUCCESS_WITH_CONFLICTS'
            ELSE 'SUCCESS' END AS status
FROM run_header h LEFT JOIN run_log l USING (run_id)
GROUP BY run_id, h.end_date, run_type, total_tables, tables_excluded
