WITH marked AS (
    SELECT received_at::DATE AS received_date,
           row_number() OVER (PARTITION BY seq ORDER BY delivery_id) > 1 AS repeated,
           max(seq) OVER (ORDER BY delivery_id) > seq AS overtaken,
           epoch_us(received_at) - epoch_us(registered_at) AS delay_us
    FROM feed_events WHERE seq IS NOT NULL
)
SELECT received_date, count(*) AS n_deliveries, count(*) FILTER (repeated) AS n_repeats,
       count(*) FILTER (overtaken AND NOT repeated) AS n_out_of_order,
       count(*) FILTER (delay_us > 3600e6 AND NOT repeated) AS n_late,
       floor(max(delay_us) FILTER (NOT repeated) / 1e6)::BIGINT AS max_delay_seconds
FROM marked GROUP BY ALL
