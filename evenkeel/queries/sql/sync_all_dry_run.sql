-- The counters of a rehearsal in which A wins, and the untouched volumes.
SELECT table_name, if(differing > 0, 'SUCCESS_WITH_CONFLICTS', 'SUCCESS') AS status,
       only_a AS inserted_a_to_b, only_b AS inserted_b_to_a, differing AS updated_a_to_b,
       0::BIGINT AS updated_b_to_a, differing AS conflict_count, input_a AS rows_a, input_b AS rows_b
FROM {{twin_counts}}
