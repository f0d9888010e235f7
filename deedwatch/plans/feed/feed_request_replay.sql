-- uses: every_copy, page_request_validation
WITH feed AS (
    SELECT seq, row_number() OVER (ORDER BY seq) AS place, count(*) OVER () AS total
    FROM (SELECT DISTINCT seq FROM every_copy WHERE seq IS NOT NULL)
), requests AS (
    SELECT * FROM page_request_validation WHERE problem IS NULL
)
SELECT request_id, from_seq, page_limit, coalesce(z.place - a.place + 1, 0) AS n_events,
       a.seq AS first_seq, z.seq AS last_seq
FROM requests
ASOF LEFT JOIN feed a ON from_seq < a.seq
LEFT JOIN feed z ON z.place = least(a.place + page_limit - 1, a.total)
