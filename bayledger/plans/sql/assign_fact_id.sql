SELECT src_order, row_number() OVER (ORDER BY src_order) AS id FROM sensor_events
