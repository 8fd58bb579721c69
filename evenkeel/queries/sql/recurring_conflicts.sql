-- The keys resolved in two or more real runs.
SELECT table_name, pk_hash_key, count(DISTINCT run_id) AS run_count, min(resolved_date) AS first_seen,
       max(resolved_date) AS last_seen,
       first(resolved_side ORDER BY resolved_date DESC, conflict_id DESC) AS last_winner
FROM conflict_log JOIN run_header USING (run_id)
WHERE resolved_side IS NOT NULL AND dry_run = 'N'
GROUP BY ALL HAVING run_count >= 2
