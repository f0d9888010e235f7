WITH RECURSIVE owned AS MATERIALIZED (
    SELECT DISTINCT unit_id, nullif(nr, '') AS nr FROM master_owners WHERE unit_id IS NOT NULL AND level_code >= 18
), spokes AS MATERIALIZED (
    SELECT unit_id, min(unit_id) OVER (PARTITION BY nr) AS hub FROM owned WHERE nr IS NOT NULL
), edges(a, b) AS MATERIALIZED (
    SELECT unnest([unit_id, hub]), unnest([hub, unit_id]) FROM spokes
), labels(unit_id, group_id) USING KEY (unit_id) AS (
    SELECT DISTINCT unit_id, unit_id FROM owned
    UNION ALL
    SELECT b, min(sent.group_id)
    FROM labels sent JOIN edges ON a = sent.unit_id JOIN recurring.labels held ON held.unit_id = b
    WHERE sent.group_id < held.group_id GROUP BY b
)
SELECT unit_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_units FROM labels
