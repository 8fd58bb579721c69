-- The configuration after the tables with a count gap have been registered.
WITH gaps AS (
    SELECT table_name, [def.column_name FOR def IN column_defs IF def.column_name IN (
               'DATE_CREATE', 'DATE_MODIF', 'USER_MODIF', 'DATE_CREATION', 'CREATED_DATE', 'UPDATED_DATE')] AS stamps
    FROM {{gap_scope}} JOIN dict_tables USING (table_name) WHERE side = 'A' AND diff <> 0
)
SELECT table_name, coalesce(c.enabled, 'Y') AS enabled, coalesce(c.sync_direction, 'BIDIRECTIONAL') AS sync_direction,
       coalesce(c.sync_mode, 'INSERT') AS sync_mode,
       coalesce(c.conflict_strategy, 'ERROR_ON_CONFLICT') AS conflict_strategy, coalesce(c.priority, 10) AS priority,
       list_sort(list_distinct(coalesce(c.excluded_columns, []) || coalesce(stamps, []))) AS excluded_columns,
       CASE WHEN c.table_name IS NULL THEN 'ADDED' WHEN gaps.table_name IS NULL THEN 'UNTOUCHED' ELSE 'KEPT' END
           AS outcome
FROM sync_config c FULL JOIN gaps USING (table_name)
