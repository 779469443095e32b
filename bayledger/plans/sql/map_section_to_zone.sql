SELECT src_order, parking_lot_section, upper(replace(zone_name, 'ß', 'ss')) AS zone_name
FROM sensor_events LEFT JOIN section_lookup USING (parking_lot_section)
