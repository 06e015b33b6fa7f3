-- uses: diagnose_anomalies, target_leaderboard
WITH leads AS (
    SELECT * FROM diagnose_anomalies
    WHERE first_month <= '2026-02-01' AND last_month >= '2025-03-01'
      AND diagnosis <> 'weather_driven'
    QUALIFY row_number() OVER (
        PARTITION BY facility_id ORDER BY round(excess_kwh, 6) DESC, first_month, fuel, shape
    ) = 1
)
SELECT facility_id, name, gap_rank, on_track, pct_reduction_so_far, required_reduction_by_now_pct,
       gap_pp, data_gap, coalesce(gap_rank <= 2, false) AS worst_offender, diagnosis AS anomaly,
       fuel AS anomaly_fuel, first_month AS anomaly_since,
       count(gap_rank) FILTER (on_track) OVER () AS sites_on_track
FROM target_leaderboard LEFT JOIN leads USING (facility_id)
