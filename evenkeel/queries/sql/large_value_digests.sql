-- The digests of every buyer, large values included.
SELECT side, buyer_id, upper(sha256(badge)) AS badge_hash,
       upper(sha256(array_to_string(['~~' || coalesce(part, '<NULL>') FOR part IN [
           buyer_id::VARCHAR, full_name, email, sponsor_id::VARCHAR,
           CASE WHEN credit_limit = 0 THEN '0'
                ELSE if(credit_limit < 0, '-', '') || rtrim(trim(abs(credit_limit)::VARCHAR, '0'), '.') END,
           notes, upper(sha256(badge))]], ''))) AS row_hash
FROM (SELECT 'A' AS side, * FROM buyer_a UNION ALL BY NAME SELECT 'B' AS side, * FROM buyer_b)
