-- uses: applicable_deliveries
WITH hours AS (
    SELECT unnest(generate_series(TIMESTAMP '2026-02-15', TIMESTAMP '2026-03-01 12:00:00', INTERVAL 1 HOUR))
           AS measured_at
), events AS (
    SELECT e.*, p.fetched_at FROM applicable_deliveries e LEFT JOIN unit_payloads p USING (event_id)
), units AS (
    SELECT measured_at, unit_id,
           arg_max(event_type <> 'slettet' AND coalesce(fetched_at > measured_at, true), seq) AS waiting
    FROM hours JOIN events ON received_at <= measured_at GROUP BY ALL
)
SELECT measured_at, count(unit_id) AS known_units, count(*) FILTER (waiting) AS waiting_units
FROM hours LEFT JOIN units USING (measured_at) GROUP BY ALL
