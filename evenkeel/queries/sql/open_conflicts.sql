-- The keys left unresolved by their table's latest comparison.
WITH comparisons AS (
    SELECT table_name, run_id FROM run_log WHERE status LIKE 'SUCCESS%'
    QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY start_date DESC, log_id DESC) = 1
),
unresolved AS (
    SELECT *, min(resolved_date) OVER same_key AS first_seen, count(*) OVER same_key AS times_logged
    FROM conflict_log WHERE resolution_strategy = 'ERROR_ON_CONFLICT'
    WINDOW same_key AS (PARTITION BY table_name, pk_hash_key)
)
SELECT table_name, pk_hash_key, pk_display, value_a, value_b, first_seen, times_logged
FROM unresolved SEMI JOIN comparisons USING (table_name, run_id)
QUALIFY row_number() OVER (PARTITION BY table_name, pk_hash_key ORDER BY conflict_id DESC) = 1
