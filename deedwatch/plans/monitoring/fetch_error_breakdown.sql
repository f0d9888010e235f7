WITH attempts AS (
    SELECT started_at::DATE AS attempt_date, http_status, unit_id, TRY_CAST(body AS JSON) AS error,
           count(*) OVER (PARTITION BY started_at::DATE) AS n_that_day
    FROM (SELECT DISTINCT * FROM fetch_attempts)
)
SELECT attempt_date, http_status,
       CASE WHEN json_type(error, '$.code') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            THEN error ->> '$.code' END AS error_code,
       count(*) AS n_attempts, count(DISTINCT unit_id) AS n_units, count(*) / max(n_that_day) AS day_share
FROM attempts WHERE http_status IS DISTINCT FROM 200 GROUP BY ALL
