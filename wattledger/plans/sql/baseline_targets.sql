-- uses: factored_readings
WITH sites AS (
    SELECT f.facility_id, coalesce(sum(tonnes), 0) AS tonnes
    FROM facilities f
    LEFT JOIN (FROM factored_readings WHERE year(reading_ts) = 2024) USING (facility_id)
    GROUP BY ALL
)
SELECT 'facility' AS scope, facility_id, 2024 AS baseline_year, round(tonnes, 3) AS baseline_tco2e,
       2030 AS target_year, target_reduction_pct
FROM sites LEFT JOIN (FROM targets WHERE scope = 'facility') USING (facility_id)
UNION ALL
SELECT 'org', NULL, 2024, round(coalesce(sum(tonnes), 0), 3), 2030, 50 FROM sites
