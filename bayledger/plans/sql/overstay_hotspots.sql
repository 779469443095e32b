-- uses: parking_stays, readings
WITH due AS (
    SELECT zone_name, booked_minutes, payment_amount, started_at + to_minutes(booked_minutes) AS runs_out_at,
           if(ended_at > runs_out_at + INTERVAL 10 MINUTES, epoch_us(ended_at) - epoch_us(runs_out_at), 0) / 6e7
               AS unpaid
    FROM parking_stays s JOIN readings r ON r.spot_id = s.spot_id AND r.event_timestamp = s.started_at
    WHERE ended_at IS NOT NULL AND zone_id IS NOT NULL AND booked_minutes > 0
)
SELECT zone_name, hour(runs_out_at)::INT AS hour_of_day, count(*) AS bookings,
       count(*) FILTER (unpaid > 0) AS overstays, sum(unpaid) AS unpaid_minutes,
       sum(if(isfinite(payment_amount) AND payment_amount > 0, unpaid * payment_amount / booked_minutes, 0))
           AS lost_revenue,
       overstays / bookings AS overstay_rate
FROM due
GROUP BY zone_name, hour_of_day
