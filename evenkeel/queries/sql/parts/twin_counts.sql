-- One row per keyed twin, in the order of a run, with its keys counted by state.
SELECT table_name, run_order,
       count(*) FILTER (state = 'ONLY_A') AS only_a,
       count(*) FILTER (state = 'ONLY_B') AS only_b,
       count(*) FILTER (state = 'DIFFERS') AS differing,
       count(*) FILTER (state = 'DIFFERS' OR (state = 'SAME' AND restamped)) AS differing_with_stamps,
       count(*) FILTER (state <> 'ONLY_B') AS input_a,
       count(*) FILTER (state <> 'ONLY_A') AS input_b,
       count(state) AS all_keys
FROM (VALUES ('BUYER', 1), ('PURCHASE', 2), ('PURCHASE_LINE', 3)) twins(table_name, run_order)
LEFT JOIN (
    SELECT 'BUYER' AS table_name, state, restamped FROM {{buyer_states}}
    UNION ALL SELECT 'PURCHASE', state, restamped FROM {{purchase_states}}
    UNION ALL SELECT 'PURCHASE_LINE', state, false FROM {{line_states}}
) USING (table_name)
GROUP BY ALL
