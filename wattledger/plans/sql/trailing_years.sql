-- Each site's tonnes in the 365 days up to its latest reading.
-- uses: factored_readings, site_spans
SELECT facility_id, last_ts,
       sum(tonnes) FILTER (reading_ts + INTERVAL 365 DAY > last_ts) AS tonnes,
       bool_or(electricity_factor + gas_factor IS NOT NULL) AS has_factors
FROM factored_readings JOIN site_spans USING (facility_id)
GROUP BY ALL
