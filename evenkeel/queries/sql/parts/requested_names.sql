-- The distinct names in each run's typed list, with the place of their first occurrence.
WITH lists AS (
    SELECT run_id, run_type,
           [upper(trim(entry, ' ')) FOR entry IN string_split(requested_tables, ',') IF trim(entry, ' ') <> ''] AS names
    FROM run_header
)
SELECT run_id, run_type, table_name, min(place)::INTEGER AS first_position
FROM (SELECT run_id, run_type, unnest(names) AS table_name, generate_subscripts(names, 1) AS place FROM lists)
GROUP BY ALL
