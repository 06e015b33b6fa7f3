-- uses: target_leaderboard, target_progress
WITH counts AS (
    SELECT count(*) AS n_sites,
           count(gap_rank) FILTER (l.on_track) AS n_on_track,
           count(gap_rank) FILTER (NOT l.on_track) AS n_behind,
           count(*) - count(gap_rank) AS n_data_gap,
           sum(p.baseline_tco2e) FILTER (gap_rank IS NOT NULL) AS baseline_tco2e,
           sum(p.current_12mo_tco2e) FILTER (gap_rank IS NOT NULL) AS current_12mo_tco2e
    FROM target_leaderboard l LEFT JOIN target_progress p USING (facility_id)
)
SELECT *,
       CASE sign(round(current_12mo_tco2e, 3) - round(baseline_tco2e, 3))
            WHEN -1 THEN 'falling' WHEN 1 THEN 'rising' WHEN 0 THEN 'flat' END AS direction
FROM counts
