WITH used AS (
    FROM sensor_events
    WHERE parking_spot_id IS NOT NULL AND occupancy_status IN ('Occupied', 'Vacant')
      AND event_timestamp BETWEEN received_at - INTERVAL 2 HOURS AND received_at + INTERVAL 2 HOURS
    QUALIFY row_number() OVER (PARTITION BY parking_spot_id, event_timestamp ORDER BY src_order) = 1
), linked AS (
    SELECT *,
           occupancy_status <> lag(occupancy_status) OVER by_time
               OR event_timestamp > lag(event_timestamp) OVER by_time + INTERVAL 24 HOURS AS starts_run,
           CASE WHEN lead(occupancy_status) OVER by_time = 'Vacant' THEN lead(event_timestamp) OVER by_time END
               AS vacant_at
    FROM used
    WINDOW by_time AS (PARTITION BY parking_spot_id ORDER BY event_timestamp)
)
SELECT parking_spot_id AS spot_id, min(event_timestamp) AS started_at,
       max(vacant_at) FILTER (vacant_at <= event_timestamp + INTERVAL 24 HOURS) AS ended_at,
       first(parking_lot_section ORDER BY event_timestamp) AS parking_lot_section, count(*) AS readings
FROM (SELECT *, count(*) FILTER (starts_run) OVER (PARTITION BY parking_spot_id ORDER BY event_timestamp) AS run
      FROM linked)
WHERE occupancy_status = 'Occupied'
GROUP BY parking_spot_id, run
HAVING ended_at IS NOT NULL
