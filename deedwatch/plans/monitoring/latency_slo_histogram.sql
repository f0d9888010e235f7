-- uses: timed_requests
SELECT service, http_method, coalesce(http_status::VARCHAR, 'IO_ERROR') AS status_tag,
       if(http_status IS NULL, coalesce(error_class, ''), '') AS error_tag,
       count(*) AS n_requests, sum(duration_ms) AS total_ms, max(duration_ms) AS max_ms,
       count(*) FILTER (duration_ms <= 100) AS le_100, count(*) FILTER (duration_ms <= 500) AS le_500,
       count(*) FILTER (duration_ms <= 1000) AS le_1000, count(*) FILTER (duration_ms <= 2000) AS le_2000,
       count(*) FILTER (duration_ms <= 5000) AS le_5000
FROM timed_requests GROUP BY ALL
