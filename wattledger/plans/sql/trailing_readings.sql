-- uses: utc_readings, site_spans
SELECT r.*, last_ts AS as_of_ts
FROM utc_readings r JOIN site_spans USING (facility_id)
WHERE reading_ts + INTERVAL 365 DAY > last_ts
