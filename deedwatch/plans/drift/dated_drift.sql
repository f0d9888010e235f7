-- The drift with its document's state; it is counted once the grace period has passed.
-- uses: drift_refresh
SELECT drift.*, status, updated_at, coalesce(updated_at < TIMESTAMP '2026-02-28 12:00:00', true) AS counted
FROM drift_refresh drift LEFT JOIN unit_documents USING (unit_id)
