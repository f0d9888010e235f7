-- uses: timed_requests
WITH calls AS (
    SELECT service, request_id, started_at, epoch_us(started_at) AS began,
           began + floor(greatest(duration_ms * 1000, 1)) AS ended
    FROM timed_requests
), crowds AS (
    SELECT c.service, c.request_id, c.started_at, count(*) AS in_flight
    FROM calls c JOIN calls other ON other.began <= c.began AND other.ended > c.began
    WHERE other.service = c.service AND (other.began, other.request_id) <= (c.began, c.request_id)
    GROUP BY ALL
)
SELECT service, date_trunc('hour', started_at) AS hour_start, count(*) AS n_requests,
       max(in_flight) AS peak_in_flight, count(*) FILTER (in_flight > 10) AS n_over_limit
FROM crowds GROUP BY ALL
