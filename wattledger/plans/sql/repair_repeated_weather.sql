-- uses: utc_weather
WITH hours AS (
    SELECT city, weather_ts, avg(DISTINCT temp_c) AS temp_c, count(*) AS n_rows
    FROM utc_weather GROUP BY ALL
)
SELECT city, weather_ts, temp_c,
       CASE WHEN temp_c >= 18 THEN 0 ELSE 18 - temp_c END AS heating_degree_hours,
       CASE WHEN temp_c <= 22 THEN 0 ELSE temp_c - 22 END AS cooling_degree_hours,
       n_rows
FROM hours
