-- One row per pointer from a line that side B lacks.
WITH new_lines AS (SELECT * FROM purchase_line_a ANTI JOIN purchase_line_b USING (purchase_id, line_no))
SELECT 'PURCHASE' AS parent_table, purchase_id AS parent_id FROM new_lines
UNION ALL SELECT 'BUYER', recipient_id FROM new_lines WHERE recipient_id IS NOT NULL
