-- uses: feed_page_bodies, feed_page_parse
SELECT page_id, from_seq, answer IS NOT NULL AS readable,
       count(event_pos)::INTEGER AS n_events, max(seq) AS highest_seq
FROM feed_page_bodies LEFT JOIN feed_page_parse USING (page_id)
GROUP BY ALL
