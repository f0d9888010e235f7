-- uses: owners_normalised
WITH held AS (
    SELECT nr, unit_id, level_code, municipality,
           count(DISTINCT unit_id) OVER (PARTITION BY nr, municipality) AS units_there
    FROM owners_normalised JOIN unit_documents USING (unit_id) WHERE id_kind <> 'serial_no'
)
SELECT nr, count(DISTINCT unit_id) AS n_units,
       count(DISTINCT unit_id) FILTER (level_code = 18) AS freehold_units,
       count(DISTINCT unit_id) FILTER (level_code > 18) AS leased_units,
       count(DISTINCT municipality) AS n_municipalities,
       any_value(municipality ORDER BY units_there DESC, municipality) AS main_municipality
FROM held GROUP BY nr
