WITH net AS (
    SELECT unit_id, count(DISTINCT patch_id) AS n_applied,
           arg_max(new_value, patch_id) FILTER (patch_kind = 'set_status') AS status,
           arg_max(patched_at, patch_id) FILTER (patch_kind = 'set_status') AS updated_at,
           arg_max(new_value, patch_id) FILTER (patch_kind = 'set_remark') AS remark
    FROM document_patches
    WHERE (patch_kind = 'set_status' AND new_value IN ('KREVER_SYNKRONISERING', 'SYNKRONISERT', 'FEIL', 'SLETTET'))
       OR (patch_kind = 'set_remark' AND new_value IS NOT NULL)
    GROUP BY ALL
)
SELECT unit_id, coalesce(p.status, d.status) AS status, coalesce(p.remark, d.remark) AS remark,
       coalesce(p.updated_at, d.updated_at) AS updated_at, coalesce(n_applied, 0) AS n_applied
FROM unit_documents d LEFT JOIN net p USING (unit_id)
