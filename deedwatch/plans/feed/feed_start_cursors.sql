-- uses: every_copy
WITH daily AS (
    SELECT registered_at::DATE AS day, min(seq) AS seq
    FROM every_copy WHERE seq IS NOT NULL AND registered_at IS NOT NULL GROUP BY ALL
), days AS (
    SELECT unnest(generate_series(min(day), DATE '2026-03-01', INTERVAL 1 DAY))::DATE AS start_date FROM daily
)
SELECT start_date, min(seq) AS start_seq FROM days LEFT JOIN daily ON day >= start_date GROUP BY ALL
