-- The journal keys that occur more than once within a side.
SELECT side, terminal, event_code, count(*) AS row_count, count(DISTINCT [caption, logged_at::VARCHAR]) AS versions,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM event_journal GROUP BY ALL HAVING count(*) > 1
