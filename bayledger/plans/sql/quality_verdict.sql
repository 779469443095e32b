-- uses: facts
SELECT count(*) FILTER (zone_id IS NULL) AS null_zones,
       count(*) - count(DISTINCT (spot_id, event_timestamp)) AS duplicate_readings,
       count(*) FILTER (is_invalid) AS invalid_status,
       null_zones + duplicate_readings + invalid_status = 0 AS passed
FROM facts
