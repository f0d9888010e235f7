-- uses: dated_drift after payload_sync after feed_sync
SELECT * FROM dated_drift_after_payload_sync_after_feed_sync
