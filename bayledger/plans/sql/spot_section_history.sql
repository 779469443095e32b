WITH used AS (
    FROM sensor_events SEMI JOIN section_lookup USING (parking_lot_section)
    WHERE parking_spot_id IS NOT NULL AND event_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY parking_spot_id, event_timestamp ORDER BY src_order) = 1
), grouped AS (
    SELECT *, row_number() OVER (PARTITION BY parking_spot_id ORDER BY event_timestamp)
              - row_number() OVER (PARTITION BY parking_spot_id, parking_lot_section ORDER BY event_timestamp) AS run
    FROM used
), runs AS (
    SELECT parking_spot_id AS spot_id, parking_lot_section, min(event_timestamp) AS valid_from, count(*) AS readings
    FROM grouped
    GROUP BY parking_spot_id, parking_lot_section, run
)
SELECT spot_id, row_number() OVER by_time::INT AS version, parking_lot_section,
       valid_from, lead(valid_from) OVER by_time AS valid_to, readings
FROM runs
WINDOW by_time AS (PARTITION BY spot_id ORDER BY valid_from)
