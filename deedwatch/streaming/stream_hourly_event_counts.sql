SELECT date_trunc('hour', registered_at) AS hour_start, coalesce(event_type, 'ukjent') AS event_type,
       count(DISTINCT seq) AS n_events
FROM feed_events
WHERE seq IS NOT NULL AND received_at - INTERVAL 24 HOUR <= registered_at
GROUP BY 1, 2
