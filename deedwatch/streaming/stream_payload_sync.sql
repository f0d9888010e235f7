-- uses: fetch_results
SELECT unit_id, attempt_id, coalesce(fetched, d.payload) AS payload,
       if(fetched IS NULL, 'FEIL', 'SYNKRONISERT') AS status, failure AS remark,
       if(fetched IS NULL, d.updated_at, started_at) AS updated_at
FROM unit_documents d JOIN fetch_results USING (event_id)
WHERE d.status = 'KREVER_SYNKRONISERING'
