-- uses: facts
SELECT *,
       lag(event_timestamp) OVER by_time AS previous_at, lag(is_occupied) OVER by_time AS previous_state,
       lead(event_timestamp) OVER by_time AS next_at, lead(is_occupied) OVER by_time AS next_state
FROM (
    FROM facts
    WHERE spot_id IS NOT NULL AND event_timestamp IS NOT NULL AND NOT is_invalid
    QUALIFY row_number() OVER (PARTITION BY spot_id, event_timestamp ORDER BY src_order) = 1
)
WINDOW by_time AS (PARTITION BY spot_id ORDER BY event_timestamp)
