-- uses: feed_page_parse
SELECT * EXCLUDE (page_id, event_pos), page_id
FROM feed_page_parse ANTI JOIN event_ledger USING (seq)
WHERE seq IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY page_id, event_pos) = 1
