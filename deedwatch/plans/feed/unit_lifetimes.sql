-- uses: unit_events
SELECT e.unit_id, min(e.seq) AS first_seq, first(e.registered_at ORDER BY e.seq) AS first_registered_at,
       deletion.seq AS deleted_seq, deletion.registered_at AS deleted_at, count(*) AS n_events
FROM (FROM unit_events WHERE event_type <> 'slettet') e
ASOF LEFT JOIN (FROM unit_events WHERE event_type = 'slettet') deletion
    ON e.unit_id = deletion.unit_id AND e.seq < deletion.seq
GROUP BY ALL
