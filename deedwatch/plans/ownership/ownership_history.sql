-- uses: owner_versions, owner_elements
WITH held AS (
    SELECT DISTINCT unit_id, nr, level_code, version, seq
    FROM owner_versions JOIN owner_elements USING (payload) WHERE named
), runs AS (
    SELECT unit_id, nr, level_code, min(version) AS from_version, min(seq) AS from_seq, count(*) AS n_versions
    FROM (SELECT *, version - row_number() OVER (PARTITION BY unit_id, nr, level_code ORDER BY version) AS run
          FROM held)
    GROUP BY unit_id, nr, level_code, run
)
SELECT r.unit_id, nr, level_code, from_version, from_seq, v.seq AS to_seq, n_versions
FROM runs r LEFT JOIN owner_versions v ON v.unit_id = r.unit_id AND v.version = from_version + n_versions
