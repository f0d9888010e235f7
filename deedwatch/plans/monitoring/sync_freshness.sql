-- uses: applicable_deliveries
SELECT registered_at::DATE AS event_date, count(*) AS n_events, count(fetched_at) AS n_fetched,
       count(*) FILTER (fetched_at <= registered_at + INTERVAL 1 HOUR) AS n_within_hour,
       count(*) FILTER (fetched_at > registered_at + INTERVAL 1 DAY) AS n_overdue,
       count(*) FILTER (received_at > registered_at + INTERVAL 1 DAY) AS n_delivered_late
FROM applicable_deliveries LEFT JOIN unit_payloads USING (event_id)
WHERE event_type <> 'slettet' AND event_id IS NOT NULL AND registered_at IS NOT NULL
GROUP BY ALL
