-- The distinct journal entries that only side A has.
SELECT terminal, event_code, caption, logged_at FROM event_journal WHERE side = 'A'
EXCEPT
SELECT terminal, event_code, caption, logged_at FROM event_journal WHERE side = 'B'
