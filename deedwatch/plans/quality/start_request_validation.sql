WITH parsed AS (
    SELECT DISTINCT request_id, param_date,
           CASE WHEN regexp_full_match(param_date, '\d{4}-\d\d-\d\d') AND param_date >= '0001'
                THEN TRY_CAST(param_date AS DATE) END AS day
    FROM request_log WHERE route = '/events/start'
)
SELECT request_id, CASE WHEN day <= DATE '2026-03-01' THEN day END AS start_date,
       CASE WHEN param_date IS NULL THEN 'must be provided'
            WHEN day IS NULL THEN 'must use ISO format YYYY-MM-DD'
            WHEN day > DATE '2026-03-01' THEN 'cannot be in the future' END AS problem
FROM parsed
