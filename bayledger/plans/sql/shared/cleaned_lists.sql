-- uses: listed_zones
SELECT release_date, src_order, zone_name, community_num, parking_area,
       park_spaces_count AS total_capacity, loaded_at AS load_timestamp
FROM listed_zones
WHERE community_name_en IS DISTINCT FROM 'Unknown' AND park_spaces_count > 0
QUALIFY row_number() OVER (PARTITION BY release_date, zone_name ORDER BY src_order) = 1
