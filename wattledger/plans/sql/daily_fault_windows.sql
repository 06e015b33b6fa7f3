-- uses: daily_mean_loads
WITH high AS (
    SELECT d.*, p.kwh AS prior_kwh,
           d.day - row_number() OVER (PARTITION BY d.facility_id ORDER BY d.day)::INT AS run
    FROM daily_mean_loads d
    JOIN daily_mean_loads p ON p.facility_id = d.facility_id AND p.day + 364 = d.day
    WHERE p.kwh > 0 AND round(d.kwh / p.kwh, 6) >= 1.3
)
SELECT facility_id, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS n_days,
       sum(kwh) / sum(prior_kwh) AS load_ratio
FROM high
GROUP BY facility_id, run
HAVING count(*) >= 5
