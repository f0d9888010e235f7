SELECT DISTINCT request_id,
       CASE WHEN regexp_full_match(coalesce(param_event_id, ''), '[\t-\r\x{85}\pZ]*') THEN 'rejected'
            WHEN p.event_id IS NULL THEN 'not_found'
            ELSE 'found' END AS outcome,
       CASE WHEN outcome = 'found' THEN p.unit_id END AS unit_id
FROM request_log LEFT JOIN unit_payloads p ON p.event_id = param_event_id
WHERE route = '/payload'
