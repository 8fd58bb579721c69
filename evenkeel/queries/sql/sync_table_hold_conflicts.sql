-- Both sides' purchases after exchanging missing rows only.
WITH stored AS (
    SELECT 'A' AS side, * FROM purchase_a
    UNION ALL SELECT 'B', * FROM purchase_b
    UNION ALL SELECT 'A', * REPLACE (NULL AS updated_date) FROM purchase_b ANTI JOIN purchase_a USING (purchase_id)
    UNION ALL SELECT 'B', * REPLACE (NULL AS updated_date) FROM purchase_a ANTI JOIN purchase_b USING (purchase_id)
)
SELECT stored.*, state = 'DIFFERS' AS in_conflict FROM stored JOIN {{purchase_states}} USING (purchase_id)
