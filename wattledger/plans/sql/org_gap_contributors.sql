-- uses: unrounded_progress
WITH excesses AS (
    SELECT facility_id, round(tonnes - baseline_tco2e * (1 - required / 100), 3) AS excess_tco2e
    FROM unrounded_progress
    WHERE baseline_tco2e > 0 AND excess_tco2e > 0
)
SELECT *, row_number() OVER worst_first AS excess_rank,
       excess_tco2e / sum(excess_tco2e) OVER () AS share,
       sum(excess_tco2e) OVER worst_first / sum(excess_tco2e) OVER () AS cumulative_share
FROM excesses
WINDOW worst_first AS (ORDER BY excess_tco2e DESC, facility_id)
