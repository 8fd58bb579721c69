-- An exchange of missing rows for the twin with the largest gap, and for its parent.
WITH tables AS (SELECT *, input_b - input_a AS diff FROM {{twin_counts}}),
chosen AS (
    SELECT * FROM tables WHERE diff <> 0 AND table_name NOT LIKE '%LINE' ORDER BY abs(diff) DESC, table_name LIMIT 1
)
SELECT table_name, 'GAP' AS origin, diff, only_a AS inserted_a_to_b, only_b AS inserted_b_to_a,
       differing AS conflict_count, all_keys AS rows_a, all_keys AS rows_b
FROM chosen
UNION ALL
SELECT table_name, 'ENROLLED', diff, only_a, only_b, differing_with_stamps, all_keys, all_keys
FROM tables WHERE table_name = 'BUYER' AND 'PURCHASE' IN (SELECT table_name FROM chosen)
