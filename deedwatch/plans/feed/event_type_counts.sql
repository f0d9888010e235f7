-- uses: first_deliveries
SELECT coalesce(event_type, 'ukjent') AS event_type, count(*) AS n_events FROM first_deliveries GROUP BY 1
