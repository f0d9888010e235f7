-- uses: unit_events
WITH ordered AS (
    SELECT seq, unit_id, event_type, lag(seq) OVER w AS previous_seq, lag(event_type) OVER w AS previous_type
    FROM unit_events
    WINDOW w AS (PARTITION BY unit_id ORDER BY seq)
)
SELECT *, CASE WHEN previous_type IS NULL AND event_type <> 'ny' THEN 'never_created'
               WHEN previous_type IN ('ny', 'endret') AND event_type = 'ny' THEN 'created_again'
               WHEN previous_type = 'slettet' AND event_type = 'endret' THEN 'changed_after_delete'
               WHEN previous_type = 'slettet' AND event_type = 'slettet' THEN 'deleted_again' END AS anomaly
FROM ordered WHERE anomaly IS NOT NULL
