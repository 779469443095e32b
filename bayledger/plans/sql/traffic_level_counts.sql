-- uses: selected
SELECT selection_id, traffic_level, count(*) AS count FROM selected WHERE traffic_level IS NOT NULL GROUP BY ALL
