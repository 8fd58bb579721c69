-- The notes and badges that differ between the sides.
WITH shared AS (
    SELECT buyer_id, a.notes AS notes_a, b.notes AS notes_b, a.badge AS badge_a, b.badge AS badge_b,
           (a.full_name, a.email, a.sponsor_id, a.credit_limit) IS NOT DISTINCT FROM
           (b.full_name, b.email, b.sponsor_id, b.credit_limit) AS small_columns_equal
    FROM buyer_a a JOIN buyer_b b USING (buyer_id)
)
SELECT buyer_id, 'NOTES' AS column_name, strlen(notes_a) AS bytes_a, strlen(notes_b) AS bytes_b, small_columns_equal
FROM shared WHERE notes_a IS DISTINCT FROM notes_b
UNION ALL
SELECT buyer_id, 'BADGE', octet_length(badge_a), octet_length(badge_b), small_columns_equal
FROM shared WHERE badge_a IS DISTINCT FROM badge_b
