WITH signs AS (
    SELECT parking_spot_id AS spot_id, received_at AS silent_since,
           lead(received_at) OVER (PARTITION BY parking_spot_id ORDER BY received_at) AS back_at
    FROM sensor_events
    WHERE parking_spot_id IS NOT NULL
), silences AS (
    SELECT *,
           epoch_us(coalesce(back_at, (SELECT max(received_at) FROM sensor_events))) - epoch_us(silent_since) AS micros
    FROM signs
)
SELECT spot_id, silent_since, back_at, micros / 3.6e9 AS silent_hours FROM silences WHERE silent_hours > 12
