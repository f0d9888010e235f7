-- uses: applicable_deliveries
WITH latest AS (
    SELECT unit_id, count(*) AS n_events, max(seq) AS seq, arg_max(status, seq) AS status
    FROM applicable_deliveries GROUP BY ALL
)
SELECT unit_id, n_events,
       CASE WHEN d.seq IS NULL THEN 'inserted' WHEN e.seq > d.seq THEN 'updated' ELSE 'skipped' END AS outcome,
       d.status AS old_status,
       if(outcome = 'skipped', d.seq, e.seq) AS seq,
       if(outcome = 'skipped', d.status, e.status) AS status,
       if(outcome = 'skipped', d.updated_at, TIMESTAMP '2026-03-01 12:00:00') AS updated_at,
       d.payload IS NOT NULL AS has_payload
FROM latest e LEFT JOIN unit_documents d USING (unit_id)
