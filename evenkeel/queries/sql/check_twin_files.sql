-- The buyers' one-sided columns, and the first side on which the journal's key repeats.
SELECT 'BUYER' AS table_name, 'RISK_BAND' AS column_name, 'MISSING_IN_B' AS issue_type, 'WARNING' AS severity,
       'A' AS side, count(risk_band) AS affected_rows
FROM buyer_a
UNION ALL
SELECT 'BUYER', 'PORTAL_VISITS', 'MISSING_IN_A', 'WARNING', 'B', count(portal_visits) FROM buyer_b
UNION ALL (
    SELECT 'EVENT_JOURNAL', NULL, 'KEY_NOT_UNIQUE', 'BLOCKING', side,
           count(*) - count(DISTINCT [terminal, event_code]) AS surplus
    FROM event_journal GROUP BY side HAVING surplus > 0 ORDER BY side LIMIT 1
)
