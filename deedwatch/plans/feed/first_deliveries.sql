SELECT * FROM feed_events
WHERE seq IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY delivery_id) = 1
