-- uses: utc_weather
SELECT facility_id, date_trunc('month', weather_ts)::DATE AS month,
       round(avg(temp_c), 1) AS avg_temp_c, round(sum(COLUMNS('_degree_hours$')), 1)
FROM facilities JOIN utc_weather USING (city)
WHERE year(weather_ts) IN (2024, 2025)
GROUP BY ALL
