-- All of each site's trend sections but their free wording.
-- uses: yoy_energy, yoy_weather, anomaly_episodes
WITH months AS (
    SELECT *, round(round(kwh, 7), 1) AS reported_kwh,
           EXISTS (
               FROM anomaly_episodes e
               WHERE e.facility_id = y.facility_id AND e.fuel = y.fuel
                 AND y.month BETWEEN first_month AND last_month
           ) AS is_flagged
    FROM yoy_energy y WHERE year(month) = 2025
),
shapes AS (
    SELECT facility_id, fuel, count(*) AS n_months,
           first(month ORDER BY reported_kwh DESC, month) AS peak_month,
           max(reported_kwh) AS peak_kwh,
           first(month ORDER BY reported_kwh, month) AS low_month, min(reported_kwh) AS low_kwh
    FROM months GROUP BY ALL
),
flags AS (
    SELECT facility_id, fuel,
           string_agg(strftime(month, '%Y-%m'), ',' ORDER BY month) AS flagged_months,
           sum(kwh) / sum(prior_kwh) - 1 AS energy_change,
           CASE WHEN count(degree_hours + prior_degree_hours) = count(*)
                 AND sum(prior_degree_hours) > 0
                THEN sum(degree_hours) / sum(prior_degree_hours) - 1 END AS weather_change
    FROM months LEFT JOIN yoy_weather USING (facility_id, fuel, month)
    WHERE is_flagged GROUP BY ALL
)
SELECT facility_id, fuel, coalesce(n_months, 0)::INT AS n_months, peak_month, peak_kwh, low_month,
       low_kwh, flagged_months, energy_change, weather_change, baseline_year, baseline_tco2e,
       target_year, target_reduction_pct
FROM (SELECT facility_id, unnest(['electricity', 'gas']) AS fuel FROM facilities)
LEFT JOIN shapes USING (facility_id, fuel)
LEFT JOIN flags USING (facility_id, fuel)
LEFT JOIN (FROM targets WHERE scope = 'facility') USING (facility_id)
