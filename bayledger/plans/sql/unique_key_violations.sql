-- uses: listed_zones
SELECT key_name, key_value, count(*) AS row_count
FROM (
    SELECT 'zone_name' AS key_name, zone_name AS key_value FROM listed_zones WHERE release_date IS NULL
    UNION ALL SELECT 'community_num', community_num::TEXT FROM raw_zones
    UNION ALL SELECT 'resend_id', src_order::TEXT FROM sensor_resends
)
GROUP BY key_name, key_value
HAVING row_count > 1 OR key_value IS NULL
