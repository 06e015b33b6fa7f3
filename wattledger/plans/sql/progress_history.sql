-- uses: factored_readings, site_spans
WITH ends AS (
    SELECT facility_id, month, max(reading_ts) AS as_of_ts FROM factored_readings GROUP BY ALL
),
years AS (
    SELECT ends.*, sum(tonnes) AS trailing_tco2e
    FROM ends JOIN factored_readings USING (facility_id)
    WHERE reading_ts <= as_of_ts AND reading_ts + INTERVAL 365 DAY > as_of_ts
    GROUP BY ALL
)
SELECT years.*,
       100 * (baseline_tco2e - trailing_tco2e) / nullif(baseline_tco2e, 0) AS reduced_pct,
       target_reduction_pct * (year(month) - baseline_year)
           / nullif(target_year - baseline_year, 0) AS required_pct,
       reduced_pct >= required_pct AS on_track,
       first_ts + INTERVAL 8759 HOUR <= as_of_ts AS full_year
FROM years
SEMI JOIN facilities USING (facility_id)
JOIN site_spans USING (facility_id)
JOIN targets USING (facility_id)
WHERE scope = 'facility'
