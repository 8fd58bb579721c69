-- The wave of each new buyer; those never reached from wave 0 are on or below a cycle.
WITH RECURSIVE new_buyers AS (SELECT buyer_id, sponsor_id FROM buyer_a ANTI JOIN buyer_b USING (buyer_id)),
waits AS (FROM new_buyers WHERE sponsor_id <> buyer_id AND sponsor_id IN (SELECT buyer_id FROM new_buyers)),
waves(buyer_id, wave) AS (
    SELECT buyer_id, 0 FROM new_buyers ANTI JOIN waits USING (buyer_id)
    UNION ALL SELECT waits.buyer_id, wave + 1 FROM waves JOIN waits ON waits.sponsor_id = waves.buyer_id
)
SELECT buyer_id, wave, wave IS NULL AS needs_deferral FROM new_buyers LEFT JOIN waves USING (buyer_id)
