-- uses: zones, load_dim_zones, facts
WITH offers AS (
    SELECT 'dim_zones' AS table_name, count(*) AS rows_offered,
           count(*) - (SELECT count(*) FROM load_dim_zones) AS rows_violating
    FROM zones
    UNION ALL
    SELECT 'fact_occupancy', count(*), count(*) FILTER (is_violating) FROM facts
)
SELECT *, max(rows_violating) OVER () > 0 AS refused, rows_offered - rows_violating AS rows_stored FROM offers
