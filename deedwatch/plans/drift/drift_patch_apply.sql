-- uses: dated_drift, master_snapshot
SELECT DISTINCT unit_id, nr, level_code, if(diff_type = 'extra', 'removed', 'added') AS outcome
FROM dated_drift WHERE counted
UNION ALL
SELECT *, 'kept' FROM (FROM master_snapshot EXCEPT SELECT unit_id, nr, level_code FROM dated_drift WHERE counted)
