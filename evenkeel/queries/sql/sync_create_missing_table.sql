-- A new buyers table loaded from side A.
SELECT * EXCLUDE (created_date) FROM buyer_a
