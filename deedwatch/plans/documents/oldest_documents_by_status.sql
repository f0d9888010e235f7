SELECT status, row_number() OVER (PARTITION BY status ORDER BY updated_at, unit_id)::INTEGER AS queue_pos,
       unit_id, event_id, remark, updated_at
FROM unit_documents QUALIFY queue_pos <= 100
