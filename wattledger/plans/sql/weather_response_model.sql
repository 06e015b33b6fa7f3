-- uses: weather_points
SELECT facility_id, fuel, count(*) AS n_hours,
       if(max(x) - min(x) >= 0.001, regr_intercept(y, x), NULL) AS base_kwh,
       if(max(x) - min(x) >= 0.001, regr_slope(y, x), NULL) AS kwh_per_degree_hour,
       if(max(x) - min(x) >= 0.001 AND max(y) - min(y) >= 0.001, regr_r2(y, x), NULL) AS r_squared
FROM weather_points
GROUP BY ALL
