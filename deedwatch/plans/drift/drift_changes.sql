-- uses: drift_refresh, drift_refresh after payload_sync
SELECT unit_id, nr, level_code, diff_type,
       CASE WHEN bool_and(earlier) THEN 'closed' WHEN bool_or(earlier) THEN 'lasting' ELSE 'opened' END AS movement
FROM (SELECT *, true AS earlier FROM drift_refresh UNION ALL SELECT *, false FROM drift_refresh_after_payload_sync)
GROUP BY ALL
