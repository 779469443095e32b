SELECT r.src_order AS resend_order, r.parking_spot_id AS spot_id, r.event_timestamp, e.src_order AS event_order,
       CASE WHEN e.src_order IS NULL THEN 'unmatched'
            WHEN r.occupancy_status IS NOT DISTINCT FROM e.occupancy_status
             AND r.payment_amount IS NOT DISTINCT FROM e.payment_amount THEN 'repeat'
            ELSE 'correction' END AS outcome
FROM sensor_resends r
LEFT JOIN sensor_events e
       ON e.parking_spot_id = r.parking_spot_id AND e.event_timestamp = r.event_timestamp
      AND e.received_at BETWEEN r.received_at - INTERVAL 72 HOURS AND r.received_at
QUALIFY row_number() OVER (PARTITION BY r.src_order ORDER BY e.src_order) = 1
