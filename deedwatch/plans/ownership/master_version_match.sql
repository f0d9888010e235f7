-- uses: owner_versions, owner_elements, master_snapshot
WITH sets AS (
    SELECT unit_id, seq, version,
           list_sort(list(DISTINCT {'nr': nr, 'code': level_code}) FILTER (named AND id_kind <> 'serial_no')) AS held
    FROM owner_versions LEFT JOIN owner_elements USING (payload) GROUP BY ALL
), master AS (
    SELECT unit_id, list_sort(list({'nr': nr, 'code': level_code})) AS listed FROM master_snapshot GROUP BY ALL
)
SELECT unit_id, count(*) AS n_versions, max(seq) FILTER (held IS NOT DISTINCT FROM listed) AS matched_seq,
       count(*) - max(version) FILTER (held IS NOT DISTINCT FROM listed) AS versions_behind
FROM sets LEFT JOIN master USING (unit_id) GROUP BY unit_id
