-- uses: drift_refresh
WITH rates AS (
    SELECT municipality, count(DISTINCT unit_id) AS n_units,
           count(DISTINCT unit_id) FILTER (diff_type IS NOT NULL) AS drifting_units,
           count(*) FILTER (diff_type = 'missing') AS missing_owners,
           count(*) FILTER (diff_type = 'extra') AS extra_owners,
           drifting_units / n_units AS drift_rate
    FROM unit_documents LEFT JOIN (SELECT DISTINCT * EXCLUDE (person_class) FROM drift_refresh) USING (unit_id)
    WHERE updated_at < TIMESTAMP '2026-02-28 12:00:00'
    GROUP BY municipality
)
SELECT *, rank() OVER (ORDER BY drift_rate DESC) AS rate_rank FROM rates
