-- uses: owners_normalised, master_snapshot
WITH reported AS (
    SELECT unit_id, nr, level_code FROM owners_normalised WHERE id_kind <> 'serial_no'
)
SELECT *, 'missing' AS diff_type FROM (FROM reported EXCEPT FROM master_snapshot)
UNION ALL
SELECT *, 'extra' FROM (FROM master_snapshot EXCEPT FROM reported)
