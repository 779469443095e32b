WITH messages AS (
    SELECT parking_lot_section, (epoch_us(received_at) - epoch_us(event_timestamp)) / 1e6 AS delay,
           parking_spot_id IS NOT NULL
               AND max(event_timestamp) OVER (PARTITION BY parking_spot_id ORDER BY src_order) > event_timestamp
               AS overtaken
    FROM sensor_events
    WHERE event_timestamp IS NOT NULL
)
SELECT parking_lot_section, count(*) AS total_events,
       count(*) FILTER (delay > 7200) AS late_events, count(*) FILTER (delay < 0) AS early_events,
       count(*) FILTER (overtaken) AS out_of_order,
       list(delay ORDER BY delay)[(total_events + 1) // 2] AS median_delay,
       list(delay ORDER BY delay)[(99 * total_events + 99) // 100] AS p99_delay
FROM messages
GROUP BY parking_lot_section
