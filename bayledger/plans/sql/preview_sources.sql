-- uses: zones, facts
SELECT 'raw_events' AS source, id::INT AS position, src_order, parking_lot_section AS label FROM facts WHERE id <= 5
UNION ALL
SELECT 'raw_zones', row_number() OVER (ORDER BY src_order)::INT AS place, src_order, community_name_en
FROM raw_zones QUALIFY place <= 5
UNION ALL
SELECT 'dim_zones', zone_id, src_order, zone_name FROM zones WHERE zone_id <= 10
UNION ALL
SELECT 'fact_occupancy', id::INT, src_order, zone_name FROM facts WHERE id <= 5
