-- The structural issues of the enabled tables.
SELECT * FROM {{structural_issues}} WHERE table_name IN (SELECT table_name FROM sync_config WHERE enabled = 'Y')
