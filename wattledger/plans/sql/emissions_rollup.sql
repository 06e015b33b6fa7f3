-- uses: counted_readings
WITH members AS (
    SELECT year(reading_ts)::INT AS year, facility_id, scope1, scope2, tonnes,
           unnest(['grid_region', 'city', 'type', 'org']) AS dimension,
           unnest([f.grid_region, city, type, NULL]) AS member
    FROM counted_readings JOIN facilities f USING (facility_id)
),
sums AS (
    SELECT year, dimension, member, coalesce(sum(scope1), 0) AS scope1_tco2e,
           coalesce(sum(scope2), 0) AS scope2_tco2e, coalesce(sum(tonnes), 0) AS total_tco2e,
           count(DISTINCT facility_id) AS n_sites
    FROM members GROUP BY ALL
)
SELECT *,
       total_tco2e
           / nullif(max(total_tco2e) FILTER (dimension = 'org') OVER (PARTITION BY year), 0)
           AS share
FROM sums
