-- The mean of each site's electricity values per day.
-- uses: utc_readings
SELECT facility_id, reading_ts::DATE AS day, avg(electricity_kwh) AS kwh
FROM utc_readings
GROUP BY ALL
