-- uses: factored_readings
WITH sites AS (
    SELECT facility_id, year(reading_ts)::INT AS year, type,
           count(DISTINCT reading_ts) AS n_hours,
           sum(tonnes) * 1e6 / max(floor_area_sqm) / count(DISTINCT reading_ts) AS g_per_sqm_hour
    FROM factored_readings JOIN facilities USING (facility_id)
    WHERE tonnes IS NOT NULL AND floor_area_sqm > 0
    GROUP BY ALL
)
SELECT *, count(*) OVER peers AS n_peers, median(g_per_sqm_hour) OVER peers AS peer_median,
       rank() OVER (peers ORDER BY round(g_per_sqm_hour, 9) DESC) AS peer_rank
FROM sites
WINDOW peers AS (PARTITION BY year, type)
