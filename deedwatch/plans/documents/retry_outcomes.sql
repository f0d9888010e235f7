-- uses: deciding_attempts
SELECT event_id, coalesce(a.outcome, 'pending') AS outcome, attempt_id, http_status, attempt AS attempts_used,
       CASE WHEN attempt = 2 THEN 4 WHEN attempt = 3 THEN 12 WHEN attempt < 2 THEN 0 END AS backoff_seconds,
       CASE WHEN a.outcome <> 'success' THEN coalesce(message, 'Ukjent feil') END AS error_text
FROM (SELECT DISTINCT event_id FROM fetch_attempts) LEFT JOIN deciding_attempts a USING (event_id)
