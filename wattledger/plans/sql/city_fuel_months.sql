-- The degree-hours behind each fuel, per city and month.
-- uses: fuel_degree_hours
SELECT city, fuel, date_trunc('month', weather_ts)::DATE AS month, sum(degree_hours) AS degree_hours
FROM fuel_degree_hours
GROUP BY ALL
