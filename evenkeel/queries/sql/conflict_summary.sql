-- Each run's logged rows by table and strategy, ranked.
SELECT run_id, table_name, resolution_strategy, count(*) AS logged_rows,
       if(resolution_strategy = 'DIRECTION_FORCED', 0, count(*)) AS real_conflicts,
       row_number() OVER (PARTITION BY run_id ORDER BY count(*) DESC, table_name, resolution_strategy) AS rank_in_run
FROM conflict_log GROUP BY run_id, table_name, resolution_strategy
