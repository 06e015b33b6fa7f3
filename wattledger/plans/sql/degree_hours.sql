-- uses: temperature_deliveries
SELECT delivery_id, city, weather_ts, temp_c,
       CASE WHEN temp_c >= 18 THEN 0 ELSE round(18 - temp_c, 2) END AS heating_degree_hours,
       CASE WHEN temp_c <= 22 THEN 0 ELSE round(temp_c - 22, 2) END AS cooling_degree_hours
FROM temperature_deliveries
