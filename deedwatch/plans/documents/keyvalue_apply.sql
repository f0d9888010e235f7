WITH deciding AS (
    SELECT * FROM state_changes
    WHERE state_key IS NOT NULL AND (change_kind = 'delete' OR (change_kind = 'set' AND state_value IS NOT NULL))
    QUALIFY row_number() OVER (PARTITION BY state_key ORDER BY change_id DESC) = 1
)
SELECT state_key, state_value, change_id FROM deciding WHERE change_kind = 'set'
UNION ALL
SELECT state_key, state_value, NULL FROM sync_state ANTI JOIN deciding USING (state_key)
