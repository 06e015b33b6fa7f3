-- uses: utc_readings, winning_deliveries, counted_readings
WITH merged AS (
    SELECT facility_id, reading_ts, electricity_kwh, gas_kwh, false AS is_late
    FROM utc_readings ANTI JOIN winning_deliveries USING (facility_id, meter_id, reading_ts)
    UNION ALL
    SELECT facility_id, reading_ts, electricity_kwh, gas_kwh, true FROM winning_deliveries
),
revised AS (
    SELECT facility_id, year(reading_ts)::INT AS year, count(*) FILTER (is_late) AS n_late_hours,
           sum(electricity_kwh * e.kgco2e_per_kwh + gas_kwh * g.kgco2e_per_kwh) / 1000 AS tonnes
    FROM merged
    JOIN facilities USING (facility_id)
    JOIN (FROM emission_factors WHERE fuel = 'electricity') e USING (grid_region)
    JOIN (FROM emission_factors WHERE fuel = 'gas') g USING (grid_region)
    GROUP BY ALL
),
reported AS (
    SELECT facility_id, year(reading_ts)::INT AS year, sum(tonnes) AS tonnes
    FROM counted_readings GROUP BY ALL
)
SELECT facility_id, year, n_late_hours,
       round(round(coalesce(reported.tonnes, 0), 9)::DECIMAL(38, 9), 3)::DOUBLE AS reported_tco2e,
       round(round(coalesce(revised.tonnes, 0), 9)::DECIMAL(38, 9), 3)::DOUBLE AS revised_tco2e
FROM revised LEFT JOIN reported USING (facility_id, year)
WHERE n_late_hours > 0 AND year <= 2025
