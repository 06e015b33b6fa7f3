-- The overall cut is linear between the rates at which some site reaches a limit.
-- uses: factored_readings
WITH sites AS (
    SELECT facility_id, sum(tonnes) AS baseline_tco2e,
           1000 * sum(tonnes) / max(floor_area_sqm) AS kg_per_sqm
    FROM factored_readings JOIN facilities USING (facility_id)
    WHERE year(reading_ts) = 2024 AND floor_area_sqm > 0
    GROUP BY ALL
    HAVING sum(tonnes) > 0
),
corners AS (
    SELECT k, (SELECT sum(baseline_tco2e * least(55, greatest(40, k * kg_per_sqm)))
                      / sum(baseline_tco2e) FROM sites) AS pct
    FROM (SELECT DISTINCT unnest([40, 55]) / kg_per_sqm AS k FROM sites)
),
bracket AS (
    SELECT max({k: k, pct: pct}) FILTER (pct < 50) AS low,
           min({k: k, pct: pct}) FILTER (pct >= 50) AS high
    FROM corners
),
shares AS (
    SELECT *, least(55, greatest(40, kg_per_sqm * (
        SELECT low.k + (high.k - low.k) * (50 - low.pct) / (high.pct - low.pct) FROM bracket
    ))) AS reduction_pct
    FROM sites
)
SELECT *, baseline_tco2e * reduction_pct / 100 AS cut_tco2e FROM shares
