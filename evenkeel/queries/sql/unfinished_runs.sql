-- The runs without an end and how far they got.
SELECT run_id, count(*) FILTER (status <> 'IN_PROGRESS') AS tables_done,
       first(table_name ORDER BY l.start_date DESC, log_id DESC) FILTER (status = 'IN_PROGRESS') AS stuck_table,
       max(greatest(h.start_date, l.start_date, l.end_date)) AS last_activity
FROM run_header h LEFT JOIN run_log l USING (run_id)
WHERE h.end_date IS NULL GROUP BY run_id
