-- uses: parsed_documents, owner_elements
SELECT unit_id,
       CASE WHEN payload IS NULL THEN 'no_payload' WHEN content IS NULL THEN 'unreadable'
            WHEN n_owners IS NULL THEN 'no_owner_list' WHEN n_owners = 0 THEN 'no_owners' END AS reason,
       0::BIGINT AS n_entries
FROM parsed_documents WHERE status <> 'SLETTET' AND reason IS NOT NULL
UNION ALL
SELECT unit_id,
       CASE WHEN unknown_owner THEN 'unknown_owner' WHEN nr IS NULL THEN 'no_identifier'
            WHEN level_code IS NULL THEN 'unknown_level' WHEN id_kind = 'serial_no' THEN 'serial_no' END AS reason,
       count(*)
FROM unit_documents JOIN owner_elements USING (payload)
WHERE status <> 'SLETTET' AND reason IS NOT NULL GROUP BY ALL
