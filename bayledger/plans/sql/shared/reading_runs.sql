-- uses: readings
SELECT *,
       count(*) FILTER (previous_state <> is_occupied OR event_timestamp > previous_at + INTERVAL 24 HOURS)
           OVER (PARTITION BY spot_id ORDER BY event_timestamp) AS run
FROM readings
