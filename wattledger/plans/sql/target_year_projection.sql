-- uses: factored_readings, full_months
WITH months AS (
    SELECT facility_id, month(month) AS season, datediff('month', DATE '2024-01-01', month) AS t,
           sum(tonnes) AS y
    FROM factored_readings SEMI JOIN full_months USING (facility_id, month)
    WHERE tonnes IS NOT NULL
    GROUP BY ALL
),
seasons AS (
    SELECT facility_id, season, avg(t) AS mean_t, avg(y) AS mean_y FROM months GROUP BY ALL
),
slopes AS (
    SELECT facility_id, regr_slope(y - mean_y, t - mean_t) AS slope
    FROM months JOIN seasons USING (facility_id, season)
    GROUP BY ALL
    HAVING count(DISTINCT season) = 12 AND count(*) >= 13
),
projections AS (
    SELECT facility_id, slope, baseline_tco2e * (1 - target_reduction_pct / 100) AS goal_tco2e,
           sum(mean_y + slope * ((target_year - 2024) * 12 + season - 1 - mean_t)) AS fitted
    FROM slopes
    JOIN seasons USING (facility_id)
    LEFT JOIN (FROM targets WHERE scope = 'facility') USING (facility_id)
    GROUP BY ALL
)
SELECT facility_id, slope AS monthly_trend_tco2e, if(fitted < 0, 0, fitted) AS projected_tco2e,
       goal_tco2e, projected_tco2e <= goal_tco2e AS meets_goal
FROM projections
