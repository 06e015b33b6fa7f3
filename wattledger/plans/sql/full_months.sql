-- The months that have readings and lie wholly within their site's span.
-- uses: utc_readings, site_spans
SELECT DISTINCT facility_id, date_trunc('month', reading_ts)::DATE AS month
FROM utc_readings JOIN site_spans USING (facility_id)
WHERE month >= first_ts AND month + INTERVAL 1 MONTH <= end_ts
