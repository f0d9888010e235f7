-- Per event, the first attempt that ended its fetch.
SELECT *, CASE WHEN http_status = 200 THEN 'success'
               WHEN http_status = 403 AND contains(body, 'FFE-005') THEN 'terminal'
               WHEN http_status = 404 AND contains(body, 'FFE-007') THEN 'terminal'
               WHEN attempt = 3 THEN 'exhausted' END AS outcome
FROM fetch_attempts
WHERE attempt <= 3 AND outcome IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY attempt_id) = 1
