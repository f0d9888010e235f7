-- uses: dated_drift
WITH sweep AS (
    SELECT grace_hours, unnest(['missing', 'extra']) AS diff_type
    FROM (SELECT unnest([0, 1, 6, 24, 72, 168, 720]) AS grace_hours)
)
SELECT grace_hours, s.diff_type, count(d.diff_type) AS drift_rows, count(DISTINCT unit_id) AS drift_units
FROM sweep s
LEFT JOIN dated_drift d ON d.diff_type = s.diff_type
      AND (updated_at IS NULL OR updated_at < TIMESTAMP '2026-03-01 12:00:00' - to_hours(grace_hours))
GROUP BY ALL
