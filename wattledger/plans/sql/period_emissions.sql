-- uses: counted_readings
SELECT f.facility_id,
       round(coalesce(sum(scope1), 0), 3) AS scope1_tco2e,
       round(coalesce(sum(scope2), 0), 3) AS scope2_tco2e,
       round(coalesce(sum(tonnes), 0), 3) AS total_tco2e,
       round(coalesce(sum(COLUMNS('_kwh$')), 0), 1),
       count(reading_ts) AS n_readings
FROM facilities f
LEFT JOIN (FROM counted_readings WHERE year(reading_ts) = 2025) USING (facility_id)
GROUP BY ALL
