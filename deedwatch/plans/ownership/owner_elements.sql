-- Every element of the owners array of every distinct payload text, stored or fetched.
WITH texts AS (
    SELECT payload FROM unit_documents UNION SELECT payload FROM unit_payloads
), elements AS (
    SELECT payload, unnest(json_extract(TRY_CAST(payload AS JSON), '$.owners[*]')) AS entry FROM texts
)
SELECT payload, entry,
       CASE WHEN json_type(entry, '$.person.national_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN 'national_id'
            WHEN json_type(entry, '$.person.temp_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN 'temp_id'
            WHEN json_type(entry, '$.person.org_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN 'org_id'
            WHEN json_type(entry, '$.person.serial_no') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN 'serial_no'
       END AS id_kind,
       json_extract_string(entry, '$.person.' || id_kind) AS nr,
       CASE entry ->> '$.ownership.level'
            WHEN 'eiendomsrett' THEN 18 WHEN 'feste' THEN 19
            WHEN 'framfeste1' THEN 20 WHEN 'framfeste2' THEN 21 WHEN 'framfeste3' THEN 22 END AS level_code,
       coalesce((entry ->> '$.person.unknown_owner') = 'true', false) AS unknown_owner,
       nr IS NOT NULL AND level_code IS NOT NULL AND NOT unknown_owner AS named
FROM elements
