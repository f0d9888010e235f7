-- uses: first_deliveries, stored_cursor
SELECT (row_number() OVER (ORDER BY seq) - 1)::INTEGER AS event_pos, * EXCLUDE (delivery_id, received_at)
FROM first_deliveries
WHERE seq > (SELECT seq FROM stored_cursor)
QUALIFY event_pos < 1000
