-- uses: listed_zones
SELECT src_order, community_name_en, zone_name, load_timestamp AS load_text, loaded_at AS load_timestamp
FROM listed_zones
WHERE release_date IS NULL
