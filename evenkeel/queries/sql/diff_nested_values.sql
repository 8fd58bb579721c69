-- Each element becomes a JSON object, whose keys keep their declared order.
WITH lists AS (
    SELECT table_name, side, 'COLUMN_DEFS' AS column_name, [to_json(e) FOR e IN column_defs] AS items FROM dict_tables
    UNION ALL SELECT table_name, side, 'KEY_DEFS', [to_json(e) FOR e IN key_defs] FROM dict_tables
    UNION ALL SELECT table_name, side, 'FK_DEFS', [to_json(e) FOR e IN fk_defs] FROM dict_tables
),
parted AS (
    SELECT table_name, column_name, a.items AS x, b.items AS y,
           list_min([p FOR p IN generate_series(1, greatest(len(a.items), len(b.items)))
                     IF a.items[p]::VARCHAR IS DISTINCT FROM b.items[p]::VARCHAR]) AS place
    FROM lists a JOIN lists b USING (table_name, column_name)
    WHERE a.side = 'A' AND b.side = 'B'
)
SELECT table_name, column_name, len(x)::INT AS size_a, len(y)::INT AS size_b, place::INT AS first_position,
       [f FOR f IN json_keys(x[place]) IF json_extract(x[place], f)::VARCHAR <> json_extract(y[place], f)::VARCHAR][1]
           AS first_field
FROM parted WHERE place IS NOT NULL
