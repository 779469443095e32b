-- uses: zoned_facts
WITH days AS (
    SELECT zone_name, event_date, isodow(event_date) >= 6 AS weekend,
           ((2000 * sum(is_occupied) + count(*)) // (2 * count(*)))::INT AS tenths
    FROM zoned_facts
    GROUP BY zone_name, event_date
), centred AS (
    SELECT *, quantile_disc(tenths, 0.5) OVER (PARTITION BY zone_name, weekend) AS middle FROM days
), measured AS (
    SELECT *, quantile_disc(abs(tenths - middle), 0.5) OVER (PARTITION BY zone_name, weekend) AS spread FROM centred
)
SELECT zone_name, event_date, tenths / 10 AS occupancy_pct, middle / 10 AS median_pct, spread / 10 AS spread_pct,
       if(tenths > middle, 'high', 'low') AS direction
FROM measured
WHERE abs(tenths - middle) > greatest(100, 3 * spread)
