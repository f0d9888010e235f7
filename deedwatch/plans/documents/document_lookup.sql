-- uses: parsed_documents
SELECT unit_id, status IS NOT NULL AS has_document, seq, event_type, status, remark, updated_at,
       CASE WHEN json_type(content, '$.wealth.asset_type') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            THEN content ->> '$.wealth.asset_type' END AS asset_type,
       n_owners AS owner_entries
FROM (SELECT DISTINCT unit_id FROM document_patches WHERE unit_id IS NOT NULL)
LEFT JOIN parsed_documents USING (unit_id)
