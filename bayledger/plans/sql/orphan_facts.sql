-- uses: facts, cleaned_releases
SELECT id, zone_id, zone_name, event_timestamp, spot_id
FROM facts
ANTI JOIN (FROM cleaned_releases WHERE release_date = (SELECT max(release_date) FROM zone_releases)) USING (zone_name)
WHERE zone_id IS NOT NULL
