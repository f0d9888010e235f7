-- uses: feed_page_parse, stored_cursor
WITH kept AS (
    SELECT * FROM feed_page_parse
    WHERE seq > (SELECT seq FROM stored_cursor) AND seq NOT IN (SELECT seq FROM event_ledger)
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY page_id, event_pos) = 1
), changed AS (
    SELECT e.unit_id, e.seq, e.event_id, e.tax_unit_id, e.registered_at, e.event_type, e.municipality, d.payload,
           CASE e.event_type WHEN 'slettet' THEN 'SLETTET' ELSE 'KREVER_SYNKRONISERING' END AS status,
           d.remark, TIMESTAMP '2026-03-01 12:00:00' AS updated_at
    FROM kept e LEFT JOIN unit_documents d USING (unit_id)
    WHERE e.unit_id IS NOT NULL AND e.event_type IN ('ny', 'endret', 'slettet')
      AND (d.seq IS NULL OR e.seq > d.seq)
    QUALIFY row_number() OVER (PARTITION BY e.unit_id ORDER BY e.seq DESC) = 1
)
SELECT *, greatest((SELECT seq FROM stored_cursor), (SELECT max(seq) FROM feed_page_parse)) AS feed_cursor
FROM (SELECT * FROM changed UNION ALL SELECT * FROM unit_documents ANTI JOIN changed USING (unit_id))
