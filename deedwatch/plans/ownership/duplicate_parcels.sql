WITH documents AS (
    FROM unit_documents UNION ALL FROM imported_documents WHERE unit_id NOT IN (SELECT unit_id FROM unit_documents)
), named AS (
    SELECT unit_id, TRY_CAST(payload AS JSON) -> '$.property.parcel' AS parcel FROM documents WHERE status <> 'SLETTET'
), typed AS (
    SELECT unit_id,
           CASE WHEN json_type(parcel, '$.municipality') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
                THEN parcel ->> '$.municipality' END AS municipality,
           [CASE WHEN json_type(parcel, path) LIKE '%BIGINT' THEN TRY_CAST(parcel ->> path AS BIGINT) END
            FOR path IN ['$.farm_no', '$.holding_no', '$.lease_no', '$.section_no']] AS numbers
    FROM named
)
SELECT unit_id, municipality, numbers[1] AS farm_no, numbers[2] AS holding_no, numbers[3] AS lease_no,
       numbers[4] AS section_no, count(*) OVER same AS n_units, min(unit_id) OVER same AS first_unit_id
FROM typed WHERE municipality IS NOT NULL AND numbers[1] IS NOT NULL AND numbers[2] IS NOT NULL
WINDOW same AS (PARTITION BY municipality, numbers)
QUALIFY n_units > 1
