-- uses: every_copy
WITH RECURSIVE pairs AS MATERIALIZED (
    SELECT DISTINCT unit_id, tax_unit_id FROM every_copy WHERE unit_id IS NOT NULL AND tax_unit_id IS NOT NULL
), spokes AS MATERIALIZED (
    SELECT unit_id, min(unit_id) OVER (PARTITION BY tax_unit_id) AS hub FROM pairs
), edges(a, b) AS MATERIALIZED (
    SELECT unnest([unit_id, hub]), unnest([hub, unit_id]) FROM spokes
), lineages(unit_id, lineage_id) USING KEY (unit_id) AS (
    SELECT DISTINCT unit_id, unit_id FROM pairs
    UNION ALL
    SELECT b, min(sent.lineage_id)
    FROM lineages sent JOIN edges ON a = sent.unit_id JOIN recurring.lineages held ON held.unit_id = b
    WHERE sent.lineage_id < held.lineage_id GROUP BY b
), sizes AS (
    SELECT lineage_id, count(DISTINCT unit_id) AS n_units, count(DISTINCT tax_unit_id) AS n_tax_units
    FROM lineages JOIN pairs USING (unit_id) GROUP BY ALL
)
SELECT unit_id, lineage_id, n_units, n_tax_units FROM lineages JOIN sizes USING (lineage_id)
