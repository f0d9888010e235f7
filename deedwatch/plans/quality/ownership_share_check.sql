-- uses: owner_elements
WITH shares AS (
    SELECT unit_id, level_code,
           CASE WHEN json_type(entry, '$.ownership.share.numerator') = 'UBIGINT'
                THEN TRY_CAST(entry ->> '$.ownership.share.numerator' AS BIGINT) END AS numerator,
           CASE WHEN json_type(entry, '$.ownership.share.denominator') = 'UBIGINT'
                THEN TRY_CAST(entry ->> '$.ownership.share.denominator' AS BIGINT) END AS denominator,
           numerator / nullif(denominator, 0) AS fraction
    FROM unit_documents JOIN owner_elements USING (payload)
    WHERE status <> 'SLETTET' AND level_code IS NOT NULL
)
SELECT unit_id, level_code, count(*) AS n_entries, count(*) - count(fraction) AS n_unusable,
       coalesce(sum(fraction), 0) AS share_sum,
       CASE WHEN n_unusable > 0 THEN 'incomplete' WHEN share_sum < 0.999999 THEN 'under'
            WHEN share_sum > 1.000001 THEN 'over' ELSE 'whole' END AS verdict
FROM shares GROUP BY unit_id, level_code
