-- uses: first_reports
WITH winners AS (
    FROM sensor_resends
    WHERE parking_spot_id IS NOT NULL AND event_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY parking_spot_id, event_timestamp
                               ORDER BY received_at DESC, src_order DESC) = 1
), merged AS (
    SELECT *, 'kept' AS origin FROM first_reports ANTI JOIN winners USING (parking_spot_id, event_timestamp)
    UNION ALL
    SELECT *, 'updated' FROM winners SEMI JOIN first_reports USING (parking_spot_id, event_timestamp)
    UNION ALL
    SELECT *, 'inserted' FROM winners ANTI JOIN first_reports USING (parking_spot_id, event_timestamp)
)
SELECT * EXCLUDE (src_order, received_at, origin), received_at, origin FROM merged
