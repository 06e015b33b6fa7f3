-- All of a facility report but its freely worded takeaway.
-- uses: full_months, counted_readings, target_leaderboard, energy_findings
WITH periods AS (
    SELECT facility_id, min(month) AS period_start, last_day(max(month)) AS period_end
    FROM full_months WHERE year(month) = 2025 GROUP BY ALL
),
figures AS (
    SELECT facility_id,
           round(coalesce(sum(scope1), 0), 3) AS scope1_tco2e,
           round(coalesce(sum(scope2), 0), 3) AS scope2_tco2e,
           round(coalesce(sum(tonnes), 0), 3) AS total_tco2e,
           round(coalesce(sum(COLUMNS('_kwh$')), 0), 1)
    FROM counted_readings JOIN periods USING (facility_id)
    WHERE reading_ts::DATE BETWEEN period_start AND period_end
    GROUP BY ALL
)
SELECT facility_id, name, 'DRAFT' AS status, period_start, period_end,
       figures.* EXCLUDE (facility_id), diagnosis, confidence, pct_reduction_so_far,
       required_reduction_by_now_pct, gap_pp, on_track,
       CASE WHEN total_tco2e IS NULL THEN 'no_data'
            WHEN period_start <> '2025-01-01' OR period_end <> '2025-12-31' THEN 'partial'
       END AS caveat
FROM target_leaderboard
JOIN energy_findings USING (facility_id)
LEFT JOIN periods USING (facility_id)
LEFT JOIN figures USING (facility_id)
