-- Each article's count gap beside its real differences.
WITH lines AS (SELECT 'A' AS side, * FROM purchase_line_a UNION ALL SELECT 'B', * FROM purchase_line_b)
SELECT article_id, count(*) FILTER (side = 'A') AS rows_a, count(*) FILTER (side = 'B') AS rows_b,
       rows_b - rows_a AS diff, count(*) FILTER (state = 'ONLY_A') AS only_a,
       count(*) FILTER (state = 'ONLY_B') AS only_b, count(*) FILTER (state = 'DIFFERS' AND side = 'A') AS differing,
       diff = 0 AND only_a + only_b + differing > 0 AS hidden
FROM lines JOIN {{line_states}} USING (purchase_id, line_no)
GROUP BY article_id
