WITH statuses(status) AS (
    VALUES ('KREVER_SYNKRONISERING'), ('SYNKRONISERT'), ('FEIL'), ('SLETTET')
)
SELECT 'seq_not_null' AS rule_name, count(*) AS rows_checked, count(*) - count(seq) AS violations FROM feed_events
UNION ALL
SELECT 'unit_id_not_null', count(*), count(*) - count(unit_id) FROM feed_events
UNION ALL
SELECT 'seq_unique', count(*), count(seq) - count(DISTINCT seq) FROM feed_events
UNION ALL
SELECT 'stored_status', count(*), count(*) - count(s.status)
FROM unit_documents d LEFT JOIN statuses s ON s.status = d.status
UNION ALL
SELECT 'patched_status', count(*), count(*) - count(status)
FROM document_patches LEFT JOIN statuses ON status = new_value WHERE patch_kind = 'set_status'
UNION ALL
SELECT 'state_key_not_null', count(*), count(*) - count(state_key) FROM state_changes WHERE change_kind = 'set'
UNION ALL
SELECT 'state_value_not_null', count(*), count(*) - count(state_value) FROM state_changes WHERE change_kind = 'set'
