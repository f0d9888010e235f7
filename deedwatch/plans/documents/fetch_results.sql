-- Per ended fetch, either the payload that it brought or the remark that it leaves.
-- uses: deciding_attempts
SELECT event_id, attempt_id, started_at,
       CASE WHEN outcome = 'success' AND json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN payload END AS fetched,
       CASE WHEN fetched IS NULL THEN coalesce(message, 'Ukjent feil') END AS failure
FROM deciding_attempts LEFT JOIN unit_payloads USING (event_id)
UNION ALL
SELECT NULL, NULL, NULL, NULL, 'Mangler hendelseId'
