WITH parsed AS (
    SELECT DISTINCT request_id, param_from,
           CASE WHEN param_from IS NULL THEN 0
                WHEN regexp_full_match(param_from, '[+-]?[0-9]+') THEN TRY_CAST(param_from AS BIGINT) END AS f,
           CASE WHEN param_limit IS NULL THEN 10
                WHEN regexp_full_match(param_limit, '[+-]?[0-9]+') THEN TRY_CAST(param_limit AS INTEGER) END AS l,
           CASE WHEN f IS NULL OR (f < 1 AND param_from IS NOT NULL) THEN 'param_from'
                WHEN l IS NULL OR l < 1 THEN 'param_limit' END AS bad_field
    FROM request_log WHERE route = '/events'
)
SELECT request_id, if(bad_field IS NULL, f, NULL) AS from_seq, if(bad_field IS NULL, l, NULL) AS page_limit, bad_field,
       CASE WHEN bad_field IS NULL THEN NULL
            WHEN if(bad_field = 'param_from', f, l) IS NULL THEN 'must be a valid integer'
            ELSE 'must be > 0' END AS problem
FROM parsed
