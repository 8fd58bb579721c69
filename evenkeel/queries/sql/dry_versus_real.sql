-- Planned against applied writes for real runs that directly follow a rehearsal of the same list.
WITH pairs AS (
    SELECT run_id AS real_run_id, lag(run_id) OVER same_list AS dry_run_id
    FROM run_header WHERE requested_tables IS NOT NULL
    WINDOW same_list AS (PARTITION BY requested_tables ORDER BY start_date, run_id)
    QUALIFY dry_run = 'N' AND lag(dry_run) OVER same_list = 'Y'
),
totals AS (
    SELECT run_id, table_name,
           sum(inserted_a_to_b + inserted_b_to_a + updated_a_to_b + updated_b_to_a)::BIGINT AS writes
    FROM run_log GROUP BY ALL
)
SELECT real_run_id, table_name, dry_run_id, planned.writes AS planned_writes, applied.writes AS applied_writes,
       (planned.writes = applied.writes) IS TRUE AS as_planned
FROM (FROM pairs JOIN totals ON run_id = dry_run_id) planned
FULL JOIN (FROM pairs JOIN totals ON run_id = real_run_id) applied USING (real_run_id, dry_run_id, table_name)
