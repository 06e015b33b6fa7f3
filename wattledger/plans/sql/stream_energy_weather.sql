-- uses: meter_deliveries, temperature_deliveries
SELECT r.delivery_id AS reading_delivery_id, w.delivery_id AS weather_delivery_id, facility_id,
       meter_id, reading_ts, electricity_kwh, gas_kwh, temp_c
FROM meter_deliveries r
JOIN facilities f USING (facility_id)
JOIN temperature_deliveries w ON w.city = f.city AND weather_ts = reading_ts
WHERE r.received_ts BETWEEN w.received_ts - INTERVAL 48 HOUR AND w.received_ts + INTERVAL 48 HOUR
