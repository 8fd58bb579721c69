-- The totals of a gap report and the freshness of each side's statistics.
SELECT *, (stats_date_a >= TIMESTAMP '2025-12-31 12:00') IS TRUE AS fresh_a,
       (stats_date_b >= TIMESTAMP '2025-12-31 12:00') IS TRUE AS fresh_b
FROM (
    SELECT count(*) AS total_tables, count(*) FILTER (diff = 0) AS tables_ok, count(*) FILTER (diff <> 0) AS tables_gap,
           count(*) - count(num_rows_a) AS tables_no_stats_a, count(*) - count(num_rows_b) AS tables_no_stats_b,
           (SELECT max(last_analyzed) FROM dict_tables WHERE side = 'A') AS stats_date_a,
           (SELECT max(last_analyzed) FROM dict_tables WHERE side = 'B') AS stats_date_b
    FROM {{gap_scope}}
)
