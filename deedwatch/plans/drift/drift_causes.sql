-- uses: dated_drift, owner_two_way_diff
SELECT DISTINCT unit_id, nr, level_code, diff_type,
       CASE WHEN status IS NULL THEN 'no_document'
            WHEN status = 'SLETTET' THEN 'deleted'
            WHEN status <> 'SYNKRONISERT' THEN 'not_synced'
            WHEN EXISTS (FROM owner_two_way_diff o
                         WHERE o.diff_type <> d.diff_type AND o.unit_id = d.unit_id AND o.nr = d.nr)
                 THEN 'level_differs'
            WHEN EXISTS (FROM owner_two_way_diff o
                         WHERE o.diff_type <> d.diff_type AND o.unit_id = d.unit_id AND o.level_code = d.level_code)
                 THEN 'owner_replaced'
            ELSE 'one_sided' END AS cause
FROM dated_drift d
