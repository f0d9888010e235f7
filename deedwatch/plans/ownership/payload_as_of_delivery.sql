WITH fetches AS (
    SELECT unit_id, event_id, seq, fetched_at FROM unit_payloads
    QUALIFY row_number() OVER (PARTITION BY unit_id, fetched_at ORDER BY seq DESC, event_id DESC) = 1
)
SELECT delivery_id, d.unit_id, p.event_id AS payload_event_id, p.seq AS payload_seq, fetched_at,
       d.seq > p.seq AS newer_event
FROM feed_events d ASOF LEFT JOIN fetches p ON d.unit_id = p.unit_id AND received_at >= fetched_at
