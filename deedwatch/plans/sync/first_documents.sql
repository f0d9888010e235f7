-- The documents that the whole feed makes in an empty store.
-- uses: applicable_deliveries
SELECT unit_id, seq, event_id, tax_unit_id, registered_at, event_type, municipality, NULL::VARCHAR AS payload,
       status, NULL::VARCHAR AS remark, TIMESTAMP '2026-03-01 12:00:00' AS updated_at
FROM applicable_deliveries WHERE seq > 1
QUALIFY seq = max(seq) OVER (PARTITION BY unit_id)
