-- Each site's electricity per hour, over all its meters.
-- uses: utc_readings
SELECT facility_id, reading_ts, sum(electricity_kwh) AS kwh
FROM utc_readings
WHERE electricity_kwh IS NOT NULL
GROUP BY ALL
