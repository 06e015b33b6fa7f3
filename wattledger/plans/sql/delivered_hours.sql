-- The deliveries of both feeds that have a whole key, in one shape.
-- uses: meter_deliveries, temperature_deliveries
SELECT * FROM (
    SELECT 'energy_readings' AS table_name, facility_id AS place, meter_id, reading_ts AS hour_ts,
           electricity_kwh AS landed_value, received_ts, delivery_id
    FROM meter_deliveries
    UNION ALL
    SELECT 'weather', city, '', weather_ts, temp_c, received_ts, delivery_id
    FROM temperature_deliveries
)
WHERE place IS NOT NULL AND meter_id IS NOT NULL AND hour_ts = date_trunc('hour', hour_ts)
