-- uses: utc_readings, utc_weather
WITH gas AS (SELECT facility_id, reading_ts, sum(gas_kwh) AS y FROM utc_readings GROUP BY ALL),
outside AS (SELECT city, weather_ts AS reading_ts, avg(temp_c) AS t FROM utc_weather GROUP BY ALL),
points AS (
    SELECT facility_id, y, t, unnest(range(20, 45)) / 2 AS balance_temp_c
    FROM gas JOIN facilities USING (facility_id) JOIN outside USING (city, reading_ts)
    WHERE y IS NOT NULL AND t IS NOT NULL
),
lines AS (
    SELECT facility_id, balance_temp_c, regr_intercept(y, x) AS base_kwh,
           regr_slope(y, x) AS kwh_per_degree_hour, regr_r2(y, x) AS r_squared, count(*) AS n_hours
    FROM (SELECT *, greatest(0, balance_temp_c - t) AS x FROM points)
    GROUP BY ALL
    HAVING max(x) - min(x) >= 0.001 AND max(y) - min(y) >= 0.001
)
SELECT *
FROM (FROM lines QUALIFY r_squared >= max(r_squared) OVER (PARTITION BY facility_id) - 1e-9)
QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY balance_temp_c) = 1
