-- uses: owner_elements
SELECT DISTINCT unit_id, nr, level_code, id_kind
FROM unit_documents JOIN owner_elements USING (payload)
WHERE status <> 'SLETTET' AND named
