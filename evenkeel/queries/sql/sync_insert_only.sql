-- A's lines after receiving those that only B had.
SELECT *, false AS inserted FROM purchase_line_a
UNION ALL
SELECT *, true FROM purchase_line_b ANTI JOIN purchase_line_a USING (purchase_id, line_no)
