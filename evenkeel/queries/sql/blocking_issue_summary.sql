-- The blocking issues of the active tables, counted by type.
SELECT table_name, issue_type, count(*) AS issue_count
FROM {{structural_issues}} SEMI JOIN {{active_config}} USING (table_name)
WHERE severity = 'BLOCKING' GROUP BY ALL
