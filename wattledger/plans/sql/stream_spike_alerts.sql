-- uses: winning_deliveries, daily_mean_loads
WITH live AS (
    SELECT facility_id, reading_ts::DATE AS day, count(electricity_kwh) AS n_values,
           avg(electricity_kwh) AS mean_kwh
    FROM winning_deliveries GROUP BY ALL
)
SELECT live.*, p.kwh AS prior_mean_kwh, round(mean_kwh / p.kwh, 6) AS ratio
FROM live JOIN daily_mean_loads p ON p.facility_id = live.facility_id AND p.day + 364 = live.day
WHERE p.kwh > 0 AND ratio >= 1.3
