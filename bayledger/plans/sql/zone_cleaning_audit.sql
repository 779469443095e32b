-- uses: listed_zones, zones
SELECT r.src_order, r.zone_name,
       CASE WHEN community_name_en = 'Unknown' THEN 'unknown'
            WHEN coalesce(park_spaces_count, 0) <= 0 THEN 'no_capacity'
            WHEN z.src_order < r.src_order THEN 'duplicate'
            ELSE 'kept' END AS outcome,
       CASE WHEN outcome IN ('kept', 'duplicate') THEN z.zone_id END AS zone_id,
       CASE WHEN outcome = 'duplicate' THEN park_spaces_count - z.total_capacity END AS capacity_gap
FROM listed_zones r LEFT JOIN zones z ON z.zone_name IS NOT DISTINCT FROM r.zone_name
WHERE release_date IS NULL
