-- Whether any purchase bound for side B has a status of more than five characters.
SELECT count(*) > 0
FROM purchase_a JOIN {{purchase_states}} USING (purchase_id)
WHERE state <> 'SAME' AND length(status) > 5
