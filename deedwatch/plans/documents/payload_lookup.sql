SELECT d.unit_id, d.event_id,
       CASE WHEN d.event_id IS NULL THEN 'no_event_id'
            WHEN p.payload IS NULL THEN 'not_found'
            WHEN p.payload = d.payload THEN 'same'
            ELSE 'new' END AS outcome,
       p.fetched_at, p.payload
FROM unit_documents d LEFT JOIN unit_payloads p ON d.event_id = p.event_id AND p.payload IS NOT NULL
