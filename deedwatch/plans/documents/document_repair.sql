WITH expected AS (
    SELECT * FROM event_ledger WHERE unit_id IS NOT NULL AND event_type IN ('ny', 'endret', 'slettet')
    QUALIFY seq = max(seq) OVER (PARTITION BY unit_id)
)
SELECT unit_id, e.seq, e.event_id, e.tax_unit_id, e.registered_at, e.event_type, e.municipality, d.payload,
       CASE e.event_type WHEN 'slettet' THEN 'SLETTET' ELSE 'KREVER_SYNKRONISERING' END AS status,
       d.remark, TIMESTAMP '2026-03-01 12:00:00' AS updated_at
FROM expected e LEFT JOIN unit_documents d USING (unit_id)
WHERE d.seq IS NULL OR d.seq < e.seq
