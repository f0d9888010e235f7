SELECT count(*) AS n_deliveries, count(*) - count(seq) AS without_seq, count(DISTINCT seq) AS n_events,
       min(seq) AS first_seq, max(seq) AS last_seq, coalesce(max(seq) + 1, 1) AS next_seq
FROM feed_events
