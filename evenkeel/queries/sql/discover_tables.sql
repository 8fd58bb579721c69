-- The default configuration of every ordinary shared table.
SELECT table_name, 'Y' AS enabled, 'BIDIRECTIONAL' AS sync_direction, 'INSERT_UPDATE' AS sync_mode,
       'ERROR_ON_CONFLICT' AS conflict_strategy, 100 AS priority, 'AUTO_DISCOVERY' AS updated_by
FROM dict_tables WHERE table_kind IN ('HEAP', 'IOT') GROUP BY table_name HAVING count(*) = 2
