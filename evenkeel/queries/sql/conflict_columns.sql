-- The members in which logged images differ, per table.
WITH images AS (
    SELECT conflict_id, table_name,
           CASE WHEN json_valid(value_a) AND regexp_matches(value_a, '^\s*\{') THEN value_a END AS a,
           CASE WHEN json_valid(value_b) AND regexp_matches(value_b, '^\s*\{') THEN value_b END AS b
    FROM conflict_log
),
members AS (
    SELECT *, unnest(list_distinct(json_keys(a) || json_keys(b))) AS column_name
    FROM images WHERE a IS NOT NULL AND b IS NOT NULL
),
differing AS (
    SELECT conflict_id, column_name, '/' || replace(replace(column_name, '~', '~0'), '/', '~1') AS pointer
    FROM members WHERE (a ->> pointer) IS DISTINCT FROM (b ->> pointer)
)
SELECT table_name,
       CASE WHEN a IS NULL OR b IS NULL THEN 'UNREADABLE' WHEN column_name IS NULL THEN 'NOT_IN_IMAGE'
            ELSE 'COLUMN' END AS cause,
       column_name, count(*) AS conflict_rows
FROM images LEFT JOIN differing USING (conflict_id) GROUP BY ALL
