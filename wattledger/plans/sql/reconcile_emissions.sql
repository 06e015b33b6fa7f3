-- uses: counted_readings
WITH sites AS (
    SELECT f.facility_id,
           round(coalesce(sum(scope1), 0), 3) AS scope1_tco2e,
           round(coalesce(sum(scope2), 0), 3) AS scope2_tco2e,
           round(coalesce(sum(tonnes), 0), 3) AS total_tco2e,
           baseline_tco2e AS declared_tco2e,
           count(*) FILTER (electricity_kwh < 0 OR gas_kwh < 0) AS n_negative
    FROM facilities f
    LEFT JOIN (FROM targets WHERE scope = 'facility') USING (facility_id)
    LEFT JOIN counted_readings r
      ON r.facility_id = f.facility_id AND year(reading_ts) = coalesce(baseline_year, 2024)
    GROUP BY ALL
)
SELECT *, scope1_tco2e >= 0 AND scope2_tco2e >= 0 AND total_tco2e >= 0 AS non_negative,
       abs(total_tco2e::DECIMAL(30, 6) - scope1_tco2e::DECIMAL(30, 6)
           - scope2_tco2e::DECIMAL(30, 6)) <= 0.002 AS scopes_add_up,
       abs(total_tco2e::DECIMAL(30, 6) - declared_tco2e::DECIMAL(30, 6)) <= 1.5 AS baseline_agrees
FROM sites
