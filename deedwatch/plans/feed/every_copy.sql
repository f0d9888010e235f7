SELECT * FROM feed_events UNION ALL BY NAME SELECT * FROM event_ledger
