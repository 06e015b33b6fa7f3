-- Each site's tonnes per day, over the readings that have any.
-- uses: factored_readings
SELECT facility_id, reading_ts::DATE AS day, month, sum(tonnes) AS tonnes,
       min(reading_ts) AS first_ts, max(reading_ts) + INTERVAL 1 HOUR AS end_ts
FROM factored_readings
WHERE tonnes IS NOT NULL
GROUP BY ALL
