WITH arrivals AS (
    SELECT parking_lot_section, received_at AS silent_since,
           lead(received_at) OVER (PARTITION BY parking_lot_section ORDER BY received_at) AS back_at,
           count(*) OVER section AS messages,
           epoch_us(max(received_at) OVER section) - epoch_us(min(received_at) OVER section) AS observed,
           count(DISTINCT parking_spot_id) OVER (PARTITION BY parking_lot_section ORDER BY received_at) AS spots
    FROM sensor_events
    WHERE parking_lot_section IS NOT NULL
    WINDOW section AS (PARTITION BY parking_lot_section)
), gaps AS (
    SELECT *, (epoch_us(coalesce(back_at, feed_end)) - epoch_us(silent_since))::DOUBLE AS gap
    FROM arrivals, (SELECT max(received_at) AS feed_end FROM sensor_events)
)
SELECT parking_lot_section, silent_since, back_at, gap / 3.6e9 AS silent_hours,
       gap * messages / nullif(observed, 0) AS missed_messages, spots,
       if(spots > 1, 'gateway', 'sensor or gateway') AS suspect
FROM gaps
WHERE silent_hours >= 1 AND missed_messages >= 20 AND messages >= 20
