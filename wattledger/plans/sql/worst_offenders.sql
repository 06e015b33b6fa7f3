-- uses: target_leaderboard, fuel_readings, city_fuel_months
WITH grid AS (
    SELECT *, unnest(range(DATE '2025-03-01', DATE '2026-03-01', INTERVAL 1 MONTH))::DATE AS month
    FROM (
        SELECT facility_id, city, gap_rank, gap_pp, unnest(['electricity', 'gas']) AS fuel
        FROM target_leaderboard JOIN facilities USING (facility_id)
        WHERE gap_rank <= 2
    )
),
energy AS (
    SELECT facility_id, fuel, date_trunc('month', reading_ts)::DATE AS month, sum(kwh) AS kwh
    FROM fuel_readings GROUP BY ALL
)
SELECT facility_id, fuel, month, gap_rank, gap_pp, energy.kwh, prior_energy.kwh AS prior_kwh,
       outside.degree_hours, prior_outside.degree_hours AS prior_degree_hours
FROM grid
LEFT JOIN energy USING (facility_id, fuel, month)
LEFT JOIN (SELECT * REPLACE ((month + INTERVAL 1 YEAR)::DATE AS month) FROM energy) prior_energy
    USING (facility_id, fuel, month)
LEFT JOIN city_fuel_months outside USING (city, fuel, month)
LEFT JOIN (
    SELECT * REPLACE ((month + INTERVAL 1 YEAR)::DATE AS month) FROM city_fuel_months
) prior_outside USING (city, fuel, month)
