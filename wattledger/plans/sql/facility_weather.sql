-- uses: utc_weather
SELECT facility_id, city, weather_ts, temp_c, heating_degree_hours, cooling_degree_hours
FROM facilities JOIN utc_weather USING (city)
