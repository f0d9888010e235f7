-- uses: every_copy
SELECT * FROM (
    SELECT * FROM every_copy WHERE seq IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY delivery_id NULLS FIRST) = 1
) WHERE unit_id IS NOT NULL AND event_type IN ('ny', 'endret', 'slettet')
