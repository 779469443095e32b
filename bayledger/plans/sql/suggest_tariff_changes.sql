-- uses: holds, zoned_facts
WITH touched AS (
    SELECT *, unnest(range(date_trunc('hour', event_timestamp), next_at, INTERVAL 1 HOUR)) AS moment
    FROM holds
    WHERE zone_id IS NOT NULL
), entries AS (
    SELECT zone_name, moment, is_occupied,
           epoch_us(least(next_at, moment + INTERVAL 1 HOUR)) - epoch_us(greatest(event_timestamp, moment)) AS held
    FROM touched
    UNION ALL BY NAME
    SELECT zone_name, event_timestamp AS moment, payment_amount, parking_duration_mins
    FROM zoned_facts
    WHERE isfinite(payment_amount) AND payment_amount > 0 AND parking_duration_mins BETWEEN 1 AND 1440
), periods AS (
    SELECT zone_name,
           if(isodow(moment) > 5, 'weekend ', 'weekday ')
               || ['night', 'morning', 'afternoon', 'evening'][hour(moment) // 6 + 1] AS period,
           sum(held) / 3.6e9 AS observed_spot_hours, sum(held * is_occupied) / sum(held) AS occupancy_rate,
           sum(payment_amount) / sum(parking_duration_mins) * 60 AS hourly_price
    FROM entries
    GROUP BY zone_name, period
)
SELECT *,
       CASE WHEN observed_spot_hours < 24 THEN 'measure' WHEN occupancy_rate > 0.8 THEN 'raise'
            WHEN occupancy_rate < 0.6 THEN 'lower' ELSE 'keep' END AS action,
       hourly_price * CASE action WHEN 'raise' THEN 1.1 WHEN 'lower' THEN 0.9 ELSE 1 END AS suggested_price
FROM periods
WHERE observed_spot_hours IS NOT NULL
