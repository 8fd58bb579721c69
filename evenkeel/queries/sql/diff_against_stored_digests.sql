-- The buyers that A has to send, by a column-by-column comparison.
SELECT buyer_id, full_name, email, sponsor_id, credit_limit, notes, badge,
       if(state = 'ONLY_A', 'INSERT_TO_B', 'UPDATE_TO_B') AS diff_type
FROM buyer_a JOIN {{buyer_states}} USING (buyer_id) WHERE state <> 'SAME'
