-- The hours in which a listed site has both energy (y) and degree-hours (x) for a fuel.
-- uses: fuel_readings, fuel_degree_hours
WITH energy AS (
    SELECT facility_id, fuel, reading_ts, sum(kwh) AS y FROM fuel_readings GROUP BY ALL
),
outside AS (
    SELECT city, fuel, weather_ts AS reading_ts, avg(degree_hours) AS x
    FROM fuel_degree_hours GROUP BY ALL
)
SELECT facility_id, fuel, reading_ts, x, y
FROM energy JOIN facilities USING (facility_id) JOIN outside USING (city, fuel, reading_ts)
WHERE x IS NOT NULL
