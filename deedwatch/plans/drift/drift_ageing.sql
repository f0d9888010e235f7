-- uses: drift_refresh
-- The log after its first run, in which all drift opens.
SELECT DISTINCT unit_id, nr, level_code, diff_type,
       TIMESTAMP '2026-03-01 12:00:00' AS opened_at, NULL::TIMESTAMP AS closed_at
FROM drift_refresh
