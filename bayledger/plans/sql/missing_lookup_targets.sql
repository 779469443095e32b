-- uses: lookup_status
SELECT parking_lot_section, zone_name FROM lookup_status WHERE status = 'NOT FOUND'
