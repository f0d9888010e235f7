-- Holds for numbers in ASCII, since DuckDB counts edits in bytes.
-- uses: owner_two_way_diff
SELECT unit_id, level_code, m.nr AS reported_nr, x.nr AS master_nr, levenshtein(m.nr, x.nr)::INTEGER AS edit_distance
FROM owner_two_way_diff m JOIN owner_two_way_diff x USING (unit_id, level_code)
WHERE m.diff_type = 'missing' AND x.diff_type = 'extra' AND edit_distance <= 2
