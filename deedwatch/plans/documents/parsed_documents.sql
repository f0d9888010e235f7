-- The documents with their payload as JSON, which is null unless it is a well-formed object.
SELECT *, CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN TRY_CAST(payload AS JSON) END AS content,
       CASE WHEN json_type(content, '$.owners') = 'ARRAY'
            THEN json_array_length(content, '$.owners')::INTEGER END AS n_owners
FROM unit_documents
