-- uses: every_copy
SELECT seq, count(*) AS n_copies,
       count(DISTINCT row(event_id, event_type, municipality, registered_at, tax_unit_id, unit_id)) AS n_variants,
       list_where(['event_id', 'event_type', 'municipality', 'registered_at', 'tax_unit_id', 'unit_id'],
                  [count(DISTINCT [event_id]) > 1, count(DISTINCT [event_type]) > 1,
                   count(DISTINCT [municipality]) > 1, count(DISTINCT [registered_at]) > 1,
                   count(DISTINCT [tax_unit_id]) > 1, count(DISTINCT [unit_id]) > 1]) AS differing
FROM every_copy WHERE seq IS NOT NULL GROUP BY seq HAVING n_variants > 1
