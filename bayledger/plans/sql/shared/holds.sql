-- uses: readings
SELECT * FROM readings WHERE next_at <= event_timestamp + INTERVAL 24 HOURS
