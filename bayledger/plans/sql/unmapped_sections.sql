-- uses: facts
SELECT parking_lot_section,
       CASE WHEN parking_lot_section IS NULL THEN 'no_section'
            WHEN l.zone_name IS NULL THEN 'not_in_lookup'
            ELSE 'no_such_zone' END AS reason,
       l.zone_name AS target, count(*) AS total_events, count(DISTINCT spot_id) AS spots,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM facts LEFT JOIN section_lookup l USING (parking_lot_section)
WHERE zone_id IS NULL
GROUP BY ALL
