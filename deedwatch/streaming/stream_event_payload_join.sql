SELECT delivery_id, d.event_id, d.unit_id, fetched_at IS NOT NULL AS served, fetched_at
FROM feed_events d
LEFT JOIN unit_payloads p
       ON p.event_id = d.event_id AND fetched_at BETWEEN received_at AND received_at + INTERVAL 1 HOUR
WHERE d.event_id IS NOT NULL AND event_type IN ('ny', 'endret')
