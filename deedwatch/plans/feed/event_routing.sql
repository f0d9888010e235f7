SELECT delivery_id, seq, unit_id,
       CASE WHEN seq IS NULL THEN 'no_seq'
            WHEN unit_id IS NULL THEN 'no_unit'
            WHEN event_type IS NULL THEN 'no_type'
            WHEN event_type NOT IN ('ny', 'endret', 'slettet') THEN 'unknown_type'
            ELSE 'apply' END AS routing,
       CASE WHEN routing <> 'apply' THEN NULL
            WHEN event_type = 'slettet' THEN 'SLETTET'
            ELSE 'KREVER_SYNKRONISERING' END AS target_status
FROM feed_events
