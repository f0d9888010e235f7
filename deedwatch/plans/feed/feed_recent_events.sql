-- uses: first_deliveries
SELECT seq, recency, event_id, coalesce(event_type, 'ukjent') AS event_type,
       CASE WHEN registered_at IS NULL THEN ''
            WHEN microsecond(registered_at) = 0 THEN strftime(registered_at, '%Y-%m-%dT%H:%M')
            WHEN microsecond(registered_at) % 1000000 = 0 THEN strftime(registered_at, '%Y-%m-%dT%H:%M:%S')
            WHEN microsecond(registered_at) % 1000 = 0 THEN strftime(registered_at, '%Y-%m-%dT%H:%M:%S.%g')
            ELSE strftime(registered_at, '%Y-%m-%dT%H:%M:%S.%f') END AS registered_text,
       municipality
FROM (SELECT *, row_number() OVER (ORDER BY seq DESC)::INTEGER AS recency FROM first_deliveries)
WHERE recency <= 20 AND event_id IS NOT NULL
