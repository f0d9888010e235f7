WITH newest AS (
    SELECT unit_id, p.payload, 'SYNKRONISERT' AS status
    FROM unit_payloads p LEFT JOIN unit_documents d USING (unit_id)
    WHERE json_type(TRY_CAST(p.payload AS JSON)) = 'OBJECT' AND (d.seq IS NULL OR p.seq >= d.seq)
    QUALIFY row_number() OVER (PARTITION BY unit_id ORDER BY p.seq DESC, p.event_id DESC) = 1
)
SELECT * FROM newest
UNION ALL
SELECT unit_id, payload, status FROM unit_documents ANTI JOIN newest USING (unit_id)
