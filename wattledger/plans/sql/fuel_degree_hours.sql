-- Each weather row once per fuel, with the degree-hours that the fuel follows.
-- uses: utc_weather
SELECT city, weather_ts, 'electricity' AS fuel, cooling_degree_hours AS degree_hours
FROM utc_weather
UNION ALL
SELECT city, weather_ts, 'gas', heating_degree_hours FROM utc_weather
