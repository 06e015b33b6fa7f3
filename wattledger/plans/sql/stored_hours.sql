-- The rows of both hourly tables in one shape.
-- uses: utc_readings, utc_weather
SELECT 'energy_readings' AS table_name, facility_id AS place, meter_id, reading_ts AS hour_ts
FROM utc_readings
UNION ALL
SELECT 'weather', city, '', weather_ts FROM utc_weather
