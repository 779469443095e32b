-- uses: hourly_occupancy
SELECT * FROM hourly_occupancy
