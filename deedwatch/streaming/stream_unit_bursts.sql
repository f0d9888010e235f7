WITH events AS (
    SELECT DISTINCT unit_id, seq, registered_at FROM feed_events
    WHERE seq IS NOT NULL AND unit_id IS NOT NULL AND received_at - INTERVAL 24 HOUR <= registered_at
), marked AS (
    SELECT *, registered_at - INTERVAL 30 MINUTE
              > lag(registered_at) OVER (PARTITION BY unit_id ORDER BY registered_at, seq) AS opens
    FROM events
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY unit_id ORDER BY registered_at, seq) AS burst FROM marked
)
SELECT unit_id, min(registered_at) AS burst_start, max(registered_at) AS burst_end,
       count(*) AS n_events, max(seq) AS last_seq
FROM numbered GROUP BY unit_id, burst
