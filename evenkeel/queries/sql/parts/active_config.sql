-- The configuration of the tables that would run.
SELECT * FROM sync_config WHERE enabled = 'Y' AND sync_direction <> 'DISABLED'
