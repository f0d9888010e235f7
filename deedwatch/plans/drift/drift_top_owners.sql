-- uses: dated_drift
SELECT nr, row_number() OVER (ORDER BY count(DISTINCT unit_id) DESC, nr)::INTEGER AS owner_rank,
       count(DISTINCT unit_id) AS n_units,
       count(DISTINCT unit_id) FILTER (diff_type = 'missing') AS missing_units,
       count(DISTINCT unit_id) FILTER (diff_type = 'extra') AS extra_units
FROM dated_drift WHERE counted AND nr IS NOT NULL AND unit_id IS NOT NULL
GROUP BY nr QUALIFY owner_rank <= 100
