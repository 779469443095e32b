SELECT src_order, community_name_en AS zone_name, community_num, parking_area,
       park_spaces_count AS total_capacity, load_timestamp
FROM raw_zones
