-- uses: page_outlines
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT * FROM page_outlines WHERE highest_seq > from_seq
    QUALIFY row_number() OVER (PARTITION BY from_seq ORDER BY page_id) = 1
), walk AS (
    SELECT from_seq, page_id, highest_seq AS final_cursor, 1::BIGINT AS n_pages, n_events::BIGINT AS n_events
    FROM steps
    UNION ALL
    SELECT w.from_seq, w.page_id, s.highest_seq, w.n_pages + 1, w.n_events + s.n_events
    FROM walk w JOIN steps s ON s.from_seq = w.final_cursor
)
SELECT * FROM walk QUALIFY n_pages = max(n_pages) OVER (PARTITION BY from_seq)
