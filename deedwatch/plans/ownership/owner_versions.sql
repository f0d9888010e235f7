-- The fetched payloads that state a list of owners, numbered per unit.
SELECT unit_id, seq, event_id, payload, row_number() OVER (PARTITION BY unit_id ORDER BY seq, event_id) AS version
FROM unit_payloads WHERE json_type(TRY_CAST(payload AS JSON), '$.owners') = 'ARRAY'
