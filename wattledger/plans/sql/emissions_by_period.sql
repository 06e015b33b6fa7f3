-- uses: counted_readings
SELECT facility_id, grain, date_trunc(grain, reading_ts)::DATE AS period_start,
       round(coalesce(sum(scope1), 0), 3) AS scope1_tco2e,
       round(coalesce(sum(scope2), 0), 3) AS scope2_tco2e,
       round(coalesce(sum(tonnes), 0), 3) AS total_tco2e,
       round(coalesce(sum(COLUMNS('_kwh$')), 0), 1),
       count(*) AS n_readings
FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM counted_readings)
GROUP BY ALL
