-- uses: drift_refresh, owners_normalised
WITH drift AS (
    SELECT DISTINCT unit_id, nr, level_code, diff_type FROM drift_refresh
), links AS (
    FROM number_reviews QUALIFY row_number() OVER (PARTITION BY master_nr ORDER BY review_id DESC) = 1
), pairs AS (
    SELECT DISTINCT d.unit_id, d.level_code, master_nr, current_nr
    FROM drift d JOIN links ON master_nr = d.nr
    JOIN owners_normalised o ON o.unit_id = d.unit_id AND o.level_code = d.level_code AND o.nr = current_nr
    WHERE diff_type = 'extra' AND id_kind <> 'serial_no'
), marked AS (
    SELECT *, (
        SELECT min(if(diff_type = 'extra', current_nr, master_nr)) FROM pairs p
        WHERE p.unit_id = d.unit_id AND p.level_code = d.level_code
          AND d.nr = if(diff_type = 'extra', master_nr, current_nr)
    ) AS other_nr
    FROM drift d
)
SELECT unit_id, nr, level_code, diff_type, other_nr IS NOT NULL AS renumbered, other_nr FROM marked
