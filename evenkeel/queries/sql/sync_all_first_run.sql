-- The outcome of a run on discovered defaults: stamps are compared, and the journal has no key.
SELECT table_name, 'AUTO_DISCOVERY' AS updated_by,
       if(differing_with_stamps > 0, 'SUCCESS_WITH_CONFLICTS', 'SUCCESS') AS status, NULL::VARCHAR AS issue_type,
       only_a AS inserted_a_to_b, only_b AS inserted_b_to_a, differing_with_stamps AS conflict_count,
       all_keys AS rows_a, all_keys AS rows_b
FROM {{twin_counts}}
UNION ALL
SELECT 'EVENT_JOURNAL', 'AUTO_DISCOVERY', 'EXCLUDED', 'PK_MISSING', 0, 0, 0,
       count(*) FILTER (side = 'A'), count(*) FILTER (side = 'B')
FROM event_journal
