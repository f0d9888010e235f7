-- uses: retry_outcomes
SELECT unit_id, if(event_id IS NULL, 'no_event_id', coalesce(outcome, 'no_attempts')) AS cause,
       if(cause = 'exhausted', 'KREVER_SYNKRONISERING', d.status) AS status, remark,
       if(cause = 'exhausted', TIMESTAMP '2026-03-01 12:00:00', d.updated_at) AS updated_at
FROM unit_documents d LEFT JOIN retry_outcomes USING (event_id)
WHERE d.status = 'FEIL'
