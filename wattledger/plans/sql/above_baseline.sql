-- uses: target_progress
SELECT facility_id, baseline_tco2e, current_12mo_tco2e, pct_reduction_so_far,
       row_number() OVER (ORDER BY pct_reduction_so_far, facility_id) AS worst_rank
FROM target_progress
WHERE pct_reduction_so_far < 0
