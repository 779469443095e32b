-- uses: zone_occupancy
SELECT zone_name, avg_occupancy_pct AS report_pct,
       round_even(occupied_events / total_events * 100 * 10, 0) / 10 AS dashboard_pct,
       report_pct <> dashboard_pct AS differs
FROM zone_occupancy
