-- uses: dated_drift
SELECT unit_id, nr, level_code, diff_type, person_class, updated_at FROM dated_drift WHERE counted
