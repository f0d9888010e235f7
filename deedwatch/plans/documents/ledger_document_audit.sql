WITH expected AS (
    SELECT unit_id, max(seq) AS ledger_seq, arg_max(event_type, seq) AS last_type
    FROM event_ledger WHERE unit_id IS NOT NULL AND event_type IN ('ny', 'endret', 'slettet') GROUP BY ALL
)
SELECT unit_id,
       CASE WHEN seq IS NULL THEN 'no_document'
            WHEN ledger_seq IS NULL THEN 'no_event'
            WHEN seq < ledger_seq THEN 'behind'
            WHEN seq > ledger_seq THEN 'ahead'
            WHEN (status = 'SLETTET') <> (last_type = 'slettet') THEN 'status_conflict' END AS problem,
       ledger_seq, seq AS document_seq, status
FROM expected FULL JOIN unit_documents USING (unit_id)
WHERE problem IS NOT NULL
