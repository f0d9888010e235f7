-- uses: parsed_documents
SELECT * FROM (
    SELECT unit_id, unnest([
        CASE WHEN content IS NULL THEN 'no_payload' END,
        CASE WHEN json_type(content, '$.identifier.unit_id') LIKE '%BIGINT'
              AND TRY_CAST(content ->> '$.identifier.unit_id' AS BIGINT) <> unit_id THEN 'unit_differs' END,
        CASE WHEN json_type(content, '$.event_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
              AND (content ->> '$.event_id') <> event_id THEN 'event_differs' END,
        CASE WHEN json_type(content, '$.property.parcel.municipality') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
              AND (content ->> '$.property.parcel.municipality') <> municipality THEN 'municipality_differs' END,
        CASE WHEN json_type(content, '$.owner_missing') = 'BOOLEAN'
              AND ((content ->> '$.owner_missing') = 'true') = (coalesce(n_owners, 0) > 0)
             THEN 'owner_flag_wrong' END
    ]) AS problem
    FROM parsed_documents WHERE status = 'SYNKRONISERT'
) WHERE problem IS NOT NULL
