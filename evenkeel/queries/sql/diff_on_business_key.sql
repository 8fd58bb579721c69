-- Each email with the buyers who hold it on either side.
WITH a AS (SELECT email, count(*) AS n, min(buyer_id) AS id FROM buyer_a WHERE email IS NOT NULL GROUP BY ALL),
b AS (SELECT email, count(*) AS n, min(buyer_id) AS id FROM buyer_b WHERE email IS NOT NULL GROUP BY ALL)
SELECT email, coalesce(a.n, 0) AS rows_a, coalesce(b.n, 0) AS rows_b,
       if(a.n = 1, a.id, NULL) AS buyer_id_a, if(b.n = 1, b.id, NULL) AS buyer_id_b,
       CASE WHEN a.n > 1 OR b.n > 1 THEN 'KEY_NOT_UNIQUE' WHEN a.n IS NULL THEN 'MISSING_IN_A'
            WHEN b.n IS NULL THEN 'MISSING_IN_B' WHEN a.id = b.id THEN 'SAME_ID' ELSE 'OTHER_ID' END AS state
FROM a FULL JOIN b USING (email)
