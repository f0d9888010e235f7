-- uses: drift_refresh after documents_with_newest_payload
SELECT * FROM drift_refresh_after_documents_with_newest_payload
