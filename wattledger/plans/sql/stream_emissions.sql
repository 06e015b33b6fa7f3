-- uses: counted_readings
SELECT facility_id, reading_ts::DATE AS day, coalesce(sum(scope1), 0) AS scope1_tco2e,
       coalesce(sum(scope2), 0) AS scope2_tco2e, coalesce(sum(tonnes), 0) AS total_tco2e,
       coalesce(sum(COLUMNS('_kwh$')), 0), count(*) AS n_readings
FROM counted_readings
GROUP BY ALL
