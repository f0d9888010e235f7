-- uses: dated_drift
SELECT diff_type, person_class, level_code, count(*) AS drift_rows, count(*) FILTER (counted) AS counted_rows,
       count(DISTINCT unit_id) FILTER (counted) AS counted_units
FROM dated_drift GROUP BY ALL
