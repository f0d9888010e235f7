SELECT status, count(unit_id) AS n_documents, count(payload) AS with_payload, min(updated_at) AS oldest_updated_at
FROM unit_documents
FULL JOIN (VALUES ('KREVER_SYNKRONISERING'), ('SYNKRONISERT'), ('FEIL'), ('SLETTET')) known(status) USING (status)
GROUP BY ALL
