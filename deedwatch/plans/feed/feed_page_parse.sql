-- uses: feed_page_bodies
WITH elements AS (
    SELECT page_id, unnest(events) AS e, generate_subscripts(events, 1) - 1 AS event_pos
    FROM (SELECT page_id, json_extract(answer, '$.events[*]') AS events FROM feed_page_bodies)
)
SELECT page_id,
       event_pos::INTEGER AS event_pos,
       CASE WHEN json_type(e, '$.seq') LIKE '%BIGINT' THEN TRY_CAST(e ->> '$.seq' AS BIGINT) END AS seq,
       CASE WHEN json_type(e, '$.event_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            THEN e ->> '$.event_id' END AS event_id,
       CASE WHEN json_type(e, '$.tax_unit_id') LIKE '%BIGINT'
            THEN TRY_CAST(e ->> '$.tax_unit_id' AS BIGINT) END AS tax_unit_id,
       CASE WHEN json_type(e, '$.unit_id') LIKE '%BIGINT'
            THEN TRY_CAST(e ->> '$.unit_id' AS BIGINT) END AS unit_id,
       CASE WHEN regexp_full_match(e ->> '$.registered_at', '\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?')
            THEN TRY_CAST(e ->> '$.registered_at' AS TIMESTAMP) END AS registered_at,
       CASE WHEN json_type(e, '$.event_type') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            THEN e ->> '$.event_type' END AS event_type,
       CASE WHEN json_type(e, '$.municipality') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            THEN e ->> '$.municipality' END AS municipality
FROM elements
