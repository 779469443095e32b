-- uses: facts
WITH paid AS (
    SELECT zone_name, vehicle_type, payment_amount, parking_duration_mins / 60 AS booked_hours
    FROM facts
    WHERE isfinite(payment_amount) AND payment_amount > 0 AND parking_duration_mins BETWEEN 1 AND 1440
), lines AS (
    SELECT zone_name, vehicle_type, count(*) AS payments,
           regr_intercept(payment_amount, booked_hours) AS base_fee,
           regr_slope(payment_amount, booked_hours) AS hourly_price
    FROM paid
    GROUP BY zone_name, vehicle_type
    HAVING count(DISTINCT booked_hours) >= 2
)
SELECT lines.*, avg(abs(payment_amount - base_fee - hourly_price * booked_hours)) AS mean_abs_error
FROM lines JOIN paid USING (zone_name, vehicle_type)
GROUP BY ALL
