-- uses: fetch_results
SELECT d.* REPLACE (
    coalesce(fetched, payload) AS payload,
    CASE WHEN fetched IS NOT NULL THEN 'SYNKRONISERT' WHEN failure IS NOT NULL THEN 'FEIL' ELSE status END AS status,
    CASE WHEN fetched IS NULL THEN coalesce(failure, remark) END AS remark,
    CASE WHEN fetched IS NULL THEN updated_at ELSE TIMESTAMP '2026-03-01 12:00:00' END AS updated_at)
FROM unit_documents d
LEFT JOIN (SELECT *, 'KREVER_SYNKRONISERING' AS settles FROM fetch_results) r
       ON d.event_id IS NOT DISTINCT FROM r.event_id AND d.status = r.settles
