-- uses: dated_drift
SELECT unit_id, nr, level_code, diff_type, person_class,
       CASE WHEN unit_id IS NULL THEN 'no_unit'
            WHEN nr IS NULL THEN 'no_nr'
            WHEN person_class IS NULL THEN 'no_class'
            WHEN person_class NOT IN ('FysiskPerson', 'JuridiskPerson', 'AnnenPerson') THEN 'unknown_class'
       END AS reject_reason
FROM dated_drift WHERE counted
