WITH parsed AS (
    SELECT event_id, unit_id, TRY_CAST(payload AS JSON) AS j, j -> '$.property.parcel' AS parcel FROM unit_payloads
)
SELECT event_id, unit_id, coalesce(json_type(j) = 'OBJECT', false) AS readable,
       CASE WHEN json_type(j, '$.identifier.tax_unit_id') LIKE '%BIGINT'
            THEN TRY_CAST(j ->> '$.identifier.tax_unit_id' AS BIGINT) END AS tax_unit_id,
       CASE WHEN json_type(parcel, '$.municipality') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            THEN parcel ->> '$.municipality' END AS municipality,
       CASE WHEN json_type(parcel, '$.farm_no') LIKE '%BIGINT'
            THEN TRY_CAST(parcel ->> '$.farm_no' AS BIGINT) END AS farm_no,
       CASE WHEN json_type(parcel, '$.holding_no') LIKE '%BIGINT'
            THEN TRY_CAST(parcel ->> '$.holding_no' AS BIGINT) END AS holding_no,
       CASE WHEN json_type(parcel, '$.lease_no') LIKE '%BIGINT'
            THEN TRY_CAST(parcel ->> '$.lease_no' AS BIGINT) END AS lease_no,
       CASE WHEN json_type(parcel, '$.section_no') LIKE '%BIGINT'
            THEN TRY_CAST(parcel ->> '$.section_no' AS BIGINT) END AS section_no,
       CASE WHEN json_type(j, '$.wealth.asset_type') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            THEN j ->> '$.wealth.asset_type' END AS asset_type,
       CASE WHEN json_type(j, '$.owner_missing') = 'BOOLEAN'
            THEN (j ->> '$.owner_missing') = 'true' END AS owner_missing,
       CASE WHEN json_type(j, '$.property.buildings') = 'ARRAY'
            THEN json_array_length(j, '$.property.buildings')::INTEGER END AS n_buildings,
       CASE WHEN json_type(j, '$.owners') = 'ARRAY' THEN json_array_length(j, '$.owners')::INTEGER END AS n_owners
FROM parsed
