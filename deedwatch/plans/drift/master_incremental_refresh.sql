-- uses: owners_normalised
WITH steps AS (
    SELECT copied_at, lead(copied_at) OVER (ORDER BY copied_at) AS next_at
    FROM (SELECT DISTINCT copied_at FROM master_copies)
), content AS (
    SELECT DISTINCT copied_at, unit_id, nr, level_code::INTEGER AS level_code FROM master_copies WHERE level_code >= 18
), reported AS (
    SELECT copied_at, unit_id, nr, level_code FROM steps, owners_normalised WHERE id_kind <> 'serial_no'
), drift AS (
    SELECT *, 'missing' AS diff_type FROM (FROM reported EXCEPT FROM content)
    WHERE nr IN (SELECT nr FROM person_identities WHERE person_class <> 'AnnenPerson')
    UNION ALL
    SELECT *, 'extra' FROM (FROM content EXCEPT FROM reported)
), earlier AS (
    SELECT next_at AS copied_at, unit_id, nr, level_code FROM content JOIN steps USING (copied_at)
), changes AS (
    SELECT *, 'added' AS change_kind FROM (FROM content EXCEPT FROM earlier)
    UNION ALL
    SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM content)
)
SELECT c.*,
       CASE d.copied_at WHEN s.next_at THEN 'opened' WHEN s.copied_at THEN 'closed' ELSE 'none' END AS drift_effect,
       d.diff_type
FROM changes c JOIN steps s ON s.next_at = c.copied_at
LEFT JOIN drift d ON d.copied_at BETWEEN s.copied_at AND s.next_at AND d.level_code = c.level_code
    AND d.unit_id IS NOT DISTINCT FROM c.unit_id AND d.nr IS NOT DISTINCT FROM c.nr
