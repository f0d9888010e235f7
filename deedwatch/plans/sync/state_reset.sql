SELECT *, 0::BIGINT AS rows_left, 1::BIGINT AS feed_cursor
FROM (SELECT 'event_ledger' AS table_name, count(*) AS rows_cleared FROM event_ledger
      UNION ALL SELECT 'unit_documents', count(*) FROM unit_documents
      UNION ALL SELECT 'unit_payloads', count(*) FROM unit_payloads)
