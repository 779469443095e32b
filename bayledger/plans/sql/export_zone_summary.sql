-- uses: zone_occupancy
SELECT * FROM zone_occupancy
