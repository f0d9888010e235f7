-- uses: owner_two_way_diff, identity_snapshot
SELECT unit_id, nr, level_code, diff_type, person_class
FROM owner_two_way_diff LEFT JOIN identity_snapshot USING (nr)
QUALIFY diff_type = 'extra' OR bool_or(person_class <> 'AnnenPerson') OVER (PARTITION BY nr)
