-- uses: counted_readings
WITH quarters AS (
    SELECT date_trunc('quarter', reading_ts)::DATE AS quarter_start,
           coalesce(sum(scope1), 0) AS scope1_tco2e, coalesce(sum(scope2), 0) AS scope2_tco2e,
           coalesce(sum(tonnes), 0) AS total_tco2e,
           coalesce(sum(tonnes) FILTER (lower(trim(source, ' ')) = 'estimate'), 0)
               AS estimated_tco2e,
           count(DISTINCT facility_id) AS n_sites
    FROM counted_readings GROUP BY ALL
)
SELECT q.* EXCLUDE (n_sites), prior.total_tco2e AS prior_total_tco2e, q.n_sites,
       q.quarter_start < (SELECT min(reading_ts) FROM counted_readings)
           OR q.quarter_start + INTERVAL 3 MONTH
              > (SELECT max(reading_ts) + INTERVAL 1 HOUR FROM counted_readings) AS is_partial
FROM quarters q
LEFT JOIN quarters prior ON prior.quarter_start + INTERVAL 1 YEAR = q.quarter_start
