SELECT service, time_bucket(INTERVAL 5 MINUTE, started_at) - to_minutes(5 * steps_back) AS window_start,
       count(*) AS n_requests,
       count(*) FILTER (http_status IS NULL OR http_status >= 500) AS n_failed,
       count(*) FILTER (duration_ms BETWEEN 0 AND 1000) AS within_1s
FROM (SELECT DISTINCT *, unnest(range(12)) AS steps_back FROM request_log)
GROUP BY ALL
