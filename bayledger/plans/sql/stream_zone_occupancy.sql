-- uses: zone_occupancy, facts
SELECT *
FROM zone_occupancy
JOIN (SELECT zone_name, max(received_at) AS last_received FROM facts GROUP BY ALL) USING (zone_name)
