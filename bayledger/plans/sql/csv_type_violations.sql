-- uses: csv_fields
WITH typed(column_name, header_name) AS (
    VALUES ('event_timestamp', 'Timestamp'), ('parking_spot_id', 'Parking_Spot_ID'),
           ('payment_amount', 'Payment_Amount'), ('parking_duration', 'Parking_Duration'),
           ('weather_temperature', 'Weather_Temperature')
)
SELECT file_name, column_name,
       count(DISTINCT line_no) AS rows_checked,
       rows_checked - count(text) FILTER (name = header_name) AS missing,
       count(*) FILTER (name = header_name AND is_bad) AS unconvertible,
       min(text) FILTER (name = header_name AND is_bad) AS example
FROM (SELECT DISTINCT file_name FROM sensor_csv_lines)
LEFT JOIN (FROM csv_fields WHERE feed = 'sensor' AND NOT too_wide) USING (file_name), typed
GROUP BY file_name, column_name
