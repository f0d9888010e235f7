-- uses: dated_drift
SELECT start_today, feed_cursor, start_today - feed_cursor AS feed_lag, due_documents, failed_documents, drift_count
FROM (SELECT
    (SELECT coalesce(min(seq), 0) FROM feed_events WHERE registered_at >= DATE '2026-03-01') AS start_today,
    (SELECT coalesce(max(TRY_CAST(state_value AS BIGINT)), -99) FROM sync_state
     WHERE state_key = 'seq' AND regexp_full_match(state_value, '[+-]?[0-9]+')) AS feed_cursor,
    (SELECT count(*) FROM unit_documents WHERE status = 'KREVER_SYNKRONISERING') AS due_documents,
    (SELECT count(*) FROM unit_documents WHERE status = 'FEIL') AS failed_documents,
    (SELECT count(*) FROM dated_drift WHERE counted) AS drift_count)
