-- uses: payload_sync after first_documents
SELECT * FROM payload_sync_after_first_documents
