-- uses: weather_points
WITH lines AS (
    SELECT facility_id, fuel, regr_intercept(y, x) AS base, regr_slope(y, x) AS slope,
           avg(y) AS mean_y
    FROM weather_points
    WHERE year(reading_ts) = 2024
    GROUP BY ALL
    HAVING max(x) - min(x) >= 0.001
)
SELECT facility_id, fuel, count(*) AS n_hours, sum(y) AS actual_kwh,
       sum(base + slope * x) AS expected_kwh, sum(mean_y) AS unadjusted_kwh,
       CASE WHEN expected_kwh > 0 THEN actual_kwh / expected_kwh END AS normalized_ratio
FROM weather_points JOIN lines USING (facility_id, fuel)
WHERE year(reading_ts) = 2025
GROUP BY facility_id, fuel
