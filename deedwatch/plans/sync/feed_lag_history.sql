-- uses: every_copy, feed_page_parse, feed_cursor_advance, stored_cursor
WITH registered AS (
    SELECT seq, min(registered_at) AS first_at
    FROM (FROM every_copy UNION ALL BY NAME FROM feed_page_parse) GROUP BY seq
), probes AS (
    SELECT DISTINCT request_id, started_at, http_status FROM request_log
    WHERE route = '/events/start' AND param_date = strftime(started_at, '%Y-%m-%d')
), traced AS (
    SELECT request_id, started_at,
           CASE WHEN http_status = 200
                THEN coalesce((SELECT min(seq) FROM registered
                               WHERE first_at BETWEEN started_at::DATE AND started_at), 0)
                ELSE -99 END AS source_start,
           coalesce((SELECT arg_max(cursor_after, page_id) FROM feed_cursor_advance JOIN feed_pages USING (page_id)
                     WHERE received_at <= started_at),
                    (SELECT seq FROM stored_cursor)) AS feed_cursor
    FROM probes
)
SELECT *, source_start - feed_cursor AS feed_lag FROM traced
