-- uses: applicable_deliveries
WITH changed AS (
    SELECT e.unit_id, e.seq, e.event_id, e.tax_unit_id, e.registered_at, e.event_type, e.municipality,
           d.payload, e.status, d.remark, e.received_at AS updated_at
    FROM applicable_deliveries e LEFT JOIN unit_documents d USING (unit_id)
    WHERE e.seq NOT IN (SELECT seq FROM event_ledger) AND (d.seq IS NULL OR e.seq > d.seq)
    QUALIFY e.seq = max(e.seq) OVER (PARTITION BY e.unit_id)
)
SELECT * FROM changed UNION ALL SELECT * FROM unit_documents ANTI JOIN changed USING (unit_id)
