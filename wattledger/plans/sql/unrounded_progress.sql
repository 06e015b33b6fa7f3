-- The achieved and the required reduction of each site with factors and a target.
-- uses: trailing_years
SELECT y.*, t.* EXCLUDE (facility_id),
       100 * (baseline_tco2e - tonnes) / nullif(baseline_tco2e, 0) AS reduced,
       target_reduction_pct * (year(last_ts) - baseline_year)
           / nullif(target_year - baseline_year, 0) AS required
FROM trailing_years y JOIN targets t USING (facility_id)
WHERE scope = 'facility' AND has_factors
