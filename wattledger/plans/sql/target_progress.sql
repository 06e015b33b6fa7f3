-- uses: unrounded_progress
SELECT facility_id, baseline_year, baseline_tco2e, target_year, target_reduction_pct,
       round(tonnes, 3) AS current_12mo_tco2e, round(reduced, 1) + 0 AS pct_reduction_so_far,
       round(required, 1) + 0 AS required_reduction_by_now_pct, reduced >= required AS on_track
FROM unrounded_progress
