-- uses: parsed_documents
WITH buildings AS (
    SELECT unit_id, municipality, unnest(list) AS building, generate_subscripts(list, 1) - 1 AS building_pos
    FROM (SELECT *, json_extract(content, '$.property.buildings[*]') AS list FROM parsed_documents)
    WHERE status <> 'SLETTET'
), dwellings AS (
    SELECT unit_id, building_pos, unnest(list) AS dwelling, generate_subscripts(list, 1) - 1 AS dwelling_pos
    FROM (SELECT *, json_extract(building, '$.dwellings[*]') AS list FROM buildings)
)
SELECT unit_id, building_pos::INTEGER AS building_pos, dwelling_pos::INTEGER AS dwelling_pos, municipality,
       CASE WHEN json_type(building, '$.building_no') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            THEN building ->> '$.building_no' END AS building_no,
       CASE WHEN json_type(dwelling, '$.dwelling_no') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            THEN dwelling ->> '$.dwelling_no' END AS dwelling_no
FROM buildings LEFT JOIN dwellings USING (unit_id, building_pos)
