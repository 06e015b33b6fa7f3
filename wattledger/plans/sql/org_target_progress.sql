-- uses: trailing_years
WITH org AS (
    SELECT *, (SELECT sum(tonnes) FROM trailing_years) AS tonnes,
           (SELECT year(max(last_ts)) FROM trailing_years) AS this_year
    FROM targets WHERE scope = 'org' AND facility_id IS NULL
),
judged AS (
    SELECT *, 100 * (baseline_tco2e - tonnes) / nullif(baseline_tco2e, 0) AS reduced,
           target_reduction_pct * (this_year - baseline_year)
               / nullif(target_year - baseline_year, 0) AS required
    FROM org
)
SELECT baseline_year, baseline_tco2e, target_year, target_reduction_pct,
       round(tonnes, 3) AS current_12mo_tco2e, round(reduced, 1) + 0 AS pct_reduction_so_far,
       round(required, 1) + 0 AS required_reduction_by_now_pct, reduced >= required AS on_track
FROM judged
