SELECT unit_id, seq, event_id, tax_unit_id, registered_at, event_type, municipality,
       CASE event_type WHEN 'slettet' THEN 'SLETTET' ELSE 'KREVER_SYNKRONISERING' END AS status,
       count(*) OVER (PARTITION BY unit_id) AS n_events
FROM event_ledger
WHERE coalesce(seq < (SELECT min(seq) FROM event_ledger WHERE registered_at >= DATE '2026-01-01'), true)
  AND unit_id IS NOT NULL AND event_type IN ('ny', 'endret', 'slettet')
QUALIFY seq = max(seq) OVER (PARTITION BY unit_id)
