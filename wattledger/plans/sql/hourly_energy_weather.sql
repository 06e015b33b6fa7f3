-- uses: utc_readings, utc_weather
WITH energy AS (
    SELECT facility_id, reading_ts, sum(electricity_kwh) AS electricity_kwh,
           sum(gas_kwh) AS gas_kwh, count(*) AS n_readings
    FROM utc_readings GROUP BY ALL
),
outside AS (
    SELECT city, weather_ts AS reading_ts, avg(COLUMNS('temp_c|_degree_hours$'))
    FROM utc_weather GROUP BY ALL
)
SELECT energy.*, temp_c, heating_degree_hours, cooling_degree_hours
FROM energy LEFT JOIN facilities USING (facility_id) LEFT JOIN outside USING (city, reading_ts)
