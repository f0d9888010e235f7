-- uses: payload_sync
WITH queue AS (
    SELECT unit_id, row_number() OVER (ORDER BY updated_at, unit_id)::INTEGER AS queue_pos
    FROM unit_documents WHERE status = 'KREVER_SYNKRONISERING' QUALIFY queue_pos <= 10
)
SELECT unit_id, queue_pos, payload, status, remark, updated_at, count(*) OVER () = 10 AS poll_again
FROM queue JOIN payload_sync USING (unit_id)
