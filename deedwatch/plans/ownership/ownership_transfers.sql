-- uses: owner_versions, owner_elements
WITH sets AS (
    SELECT event_id, unit_id, seq, version, coalesce(list(DISTINCT nr ORDER BY nr) FILTER (named), []) AS owners
    FROM owner_versions LEFT JOIN owner_elements USING (payload) GROUP BY ALL
)
SELECT v.event_id, v.unit_id, v.seq, p.seq AS previous_seq,
       [nr FOR nr IN v.owners IF NOT list_contains(p.owners, nr)] AS gained,
       [nr FOR nr IN p.owners IF NOT list_contains(v.owners, nr)] AS lost,
       len(list_intersect(v.owners, p.owners))::INTEGER AS n_kept
FROM sets v JOIN sets p ON p.unit_id = v.unit_id AND p.version = v.version - 1
WHERE v.owners <> p.owners
