-- The unconfigured ancestors of enabled tables with their inherited direction, and the inactive parents.
WITH RECURSIVE links AS (FROM {{links}} WHERE child <> parent),
active AS {{active_config}},
in_scope(table_name) AS (
    SELECT table_name FROM sync_config WHERE enabled = 'Y'
    UNION SELECT parent FROM in_scope JOIN links ON child = table_name
),
inherited(table_name, direction) AS (
    SELECT table_name, sync_direction FROM active
    UNION SELECT parent, direction FROM inherited JOIN links ON child = table_name
    WHERE parent NOT IN (SELECT table_name FROM sync_config)
)
SELECT table_name, 'FK_PARENT_ENROLLED' AS issue_type,
       if(count(direction) = 1, min(direction), 'BIDIRECTIONAL') AS sync_direction
FROM in_scope ANTI JOIN sync_config USING (table_name) LEFT JOIN inherited USING (table_name)
GROUP BY table_name
UNION ALL
SELECT table_name, 'FK_PARENT_DISABLED', NULL FROM sync_config ANTI JOIN active USING (table_name)
WHERE table_name IN (SELECT parent FROM links JOIN in_scope ON child = table_name)
