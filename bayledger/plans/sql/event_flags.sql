-- uses: facts
SELECT src_order, event_timestamp, hour_of_day, dayname(event_timestamp) AS day_of_week,
       peak_hour_flag, period, occupancy_status, is_occupied
FROM facts
