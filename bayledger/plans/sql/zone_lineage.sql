-- uses: listed_zones
WITH RECURSIVE sightings AS (
    SELECT DISTINCT zone_name, CASE WHEN community_num > 0 THEN community_num END AS number
    FROM listed_zones
    WHERE zone_name <> 'UNKNOWN'
), links AS (
    SELECT zone_name, min(zone_name) OVER (PARTITION BY number) AS relative FROM sightings WHERE number IS NOT NULL
), steps AS (
    SELECT zone_name, relative FROM links UNION SELECT relative, zone_name FROM links
), reach(origin, zone_name) AS (
    -- Only a name without a lesser relative can be the least of its lineage.
    SELECT zone_name, zone_name FROM sightings ANTI JOIN (FROM links WHERE relative < zone_name) USING (zone_name)
    UNION
    SELECT origin, relative FROM reach JOIN steps USING (zone_name)
), members AS (
    SELECT zone_name, min(origin) AS lineage_name FROM reach GROUP BY zone_name
), sizes AS (
    SELECT lineage_name, count(DISTINCT zone_name) AS names, count(DISTINCT number) AS numbers
    FROM members JOIN sightings USING (zone_name)
    GROUP BY lineage_name
)
SELECT zone_name, lineage_name, names, numbers FROM members JOIN sizes USING (lineage_name)
