-- uses: facts
SELECT * FROM facts WHERE zone_id IS NOT NULL AND event_timestamp IS NOT NULL
