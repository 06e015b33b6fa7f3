-- uses: yoy_energy, diagnose_anomalies
WITH compared AS (
    SELECT facility_id, count(DISTINCT month) AS n_months
    FROM yoy_energy WHERE ratio IS NOT NULL AND year(month) = 2025 GROUP BY ALL
),
leads AS (
    SELECT *, count(*) OVER (PARTITION BY facility_id) AS n_found
    FROM diagnose_anomalies
    WHERE 2025 BETWEEN year(first_month) AND year(last_month)
    QUALIFY row_number() OVER (
        PARTITION BY facility_id ORDER BY round(excess_kwh, 6) DESC, first_month, fuel, shape
    ) = 1
)
SELECT facility_id, coalesce(n_months, 0)::INT AS months_compared,
       coalesce(n_found, 0)::INT AS n_episodes,
       fuel, shape, first_month, last_month, energy_change, weather_change,
       coalesce(diagnosis, if(n_months IS NULL, 'insufficient_history', 'clean')) AS diagnosis,
       coalesce(confidence, if(n_months IS NULL, 'low', 'high')) AS confidence
FROM facilities LEFT JOIN compared USING (facility_id) LEFT JOIN leads USING (facility_id)
