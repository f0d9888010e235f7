-- The raw pages with their JSON object, which is null for an unreadable page.
SELECT page_id, from_seq,
       CASE WHEN http_status = 200 AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
            THEN TRY_CAST(body AS JSON) END AS answer
FROM feed_pages
