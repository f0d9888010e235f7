WITH calls AS (
    SELECT *, coalesce(http_status >= 500, true) AS failed, lead(started_at) OVER w AS next_at,
           row_number() OVER w AS place
    FROM (SELECT DISTINCT request_id, service, started_at, http_status FROM request_log)
    WINDOW w AS (PARTITION BY service ORDER BY started_at, request_id)
), failures AS (
    SELECT *, place - row_number() OVER (PARTITION BY service ORDER BY place) AS run FROM calls WHERE failed
)
SELECT arg_min(request_id, place) AS first_request_id, service, min(started_at) AS started_at,
       max(started_at) AS last_failure_at, last(next_at ORDER BY place) AS recovered_at, count(*) AS n_failures
FROM failures GROUP BY service, run HAVING n_failures >= 3
