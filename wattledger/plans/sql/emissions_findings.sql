-- uses: feed_status, target_progress, emissions_by_period
SELECT s.facility_id, last_full_month AS month, scope1_tco2e, scope2_tco2e, total_tco2e,
       electricity_kwh, gas_kwh, baseline_tco2e, current_12mo_tco2e, pct_reduction_so_far,
       required_reduction_by_now_pct,
       round(required_reduction_by_now_pct - pct_reduction_so_far, 1) AS gap_pp, on_track,
       CASE WHEN total_tco2e IS NULL THEN 'no_data' WHEN lag_hours > 48 THEN 'stale'
            WHEN gap_pp IS NULL THEN 'no_progress' ELSE 'ok' END AS data_quality
FROM feed_status s
LEFT JOIN target_progress USING (facility_id)
LEFT JOIN emissions_by_period e
  ON e.facility_id = s.facility_id AND grain = 'month' AND period_start = last_full_month
