WITH listed AS (
    SELECT nr, list_sort(list_distinct(list(person_class))) AS known FROM person_identities GROUP BY nr
)
SELECT nr,
       CASE WHEN known IS NULL THEN 'unlisted'
            WHEN len(known) = 0 THEN 'no_class'
            WHEN len(known) > 1 THEN 'several_classes'
            WHEN bool_or(owner_class <> known[1]) THEN 'class_differs' END AS problem,
       coalesce(known, []) AS classes, count(DISTINCT unit_id) AS n_units
FROM master_owners LEFT JOIN listed USING (nr)
WHERE level_code >= 18 AND nr IS NOT NULL
GROUP BY nr, known HAVING problem IS NOT NULL
