-- uses: page_outlines, stored_cursor
WITH traced AS (
    SELECT *, coalesce(last_value(highest_seq IGNORE NULLS) OVER (ORDER BY page_id),
                       (SELECT seq FROM stored_cursor)) AS cursor_after
    FROM page_outlines
)
SELECT page_id, readable, n_events, cursor_after,
       cursor_after < coalesce(lag(cursor_after) OVER (ORDER BY page_id),
                               (SELECT seq FROM stored_cursor)) AS rewound,
       CASE n_events WHEN 1000 THEN 0 ELSE 60 END AS wait_seconds
FROM traced
