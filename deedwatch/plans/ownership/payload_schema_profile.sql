-- Holds for member names without quotes or square brackets, which DuckDB's paths would escape.
WITH objects AS (
    SELECT event_id, fetched_at, TRY_CAST(payload AS JSON) AS j FROM unit_payloads WHERE json_type(j) = 'OBJECT'
)
SELECT replace(regexp_replace(node.fullkey, '\[\d+\]', '[]', 'g'), '"', '') AS json_path,
       CASE WHEN node.type = 'VARCHAR' THEN 'string'
            WHEN node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(node.type) END AS json_type,
       count(*) AS n_values, count(DISTINCT event_id) AS n_payloads, min(fetched_at) AS first_seen
FROM objects, json_tree(j) node
WHERE node.fullkey <> '$'
GROUP BY ALL
