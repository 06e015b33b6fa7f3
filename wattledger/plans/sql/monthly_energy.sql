-- uses: utc_readings
SELECT facility_id, date_trunc('month', reading_ts)::DATE AS month,
       round(sum(COLUMNS('_kwh$')), 1)
FROM utc_readings
WHERE year(reading_ts) IN (2024, 2025)
GROUP BY ALL
