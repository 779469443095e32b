-- uses: facts
SELECT zone_name, row_number() OVER (ORDER BY min(src_order)) AS position
FROM facts
WHERE zone_id IS NOT NULL
GROUP BY zone_name
