-- From each site's first reading to an hour after its last.
-- uses: utc_readings
SELECT facility_id, count(*) AS n_readings, min(reading_ts) AS first_ts, max(reading_ts) AS last_ts,
       max(reading_ts) + INTERVAL 1 HOUR AS end_ts
FROM utc_readings
GROUP BY ALL
