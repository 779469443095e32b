-- uses: facts
SELECT date_trunc('hour', received_at) AS received_hour, count(*) AS total_events,
       count(*) FILTER (zone_id IS NULL) AS null_zones, count(*) FILTER (copy_no > 1) AS duplicate_readings,
       count(*) FILTER (is_invalid) AS invalid_status,
       null_zones + duplicate_readings + invalid_status = 0 AS passed
FROM (SELECT *, row_number() OVER (PARTITION BY spot_id, event_timestamp ORDER BY src_order) AS copy_no FROM facts)
GROUP BY received_hour
