-- uses: map_section_to_zone, zones
SELECT e.*, zone_id FROM map_section_to_zone e LEFT JOIN zones USING (zone_name)
