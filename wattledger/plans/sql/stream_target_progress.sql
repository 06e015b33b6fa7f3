-- uses: utc_readings, winning_deliveries, site_spans
WITH extended AS (
    SELECT *, max(reading_ts) OVER (PARTITION BY facility_id) AS latest_ts
    FROM (
        SELECT facility_id, reading_ts, electricity_kwh, gas_kwh FROM utc_readings
        UNION ALL
        SELECT facility_id, reading_ts, electricity_kwh, gas_kwh
        FROM winning_deliveries LEFT JOIN site_spans USING (facility_id)
        WHERE last_ts IS NULL OR reading_ts > last_ts
    )
),
years AS (
    SELECT facility_id, latest_ts,
           sum(electricity_kwh * e.kgco2e_per_kwh + gas_kwh * g.kgco2e_per_kwh) / 1000 AS tonnes
    FROM extended
    JOIN facilities USING (facility_id)
    JOIN (FROM emission_factors WHERE fuel = 'electricity') e USING (grid_region)
    JOIN (FROM emission_factors WHERE fuel = 'gas') g USING (grid_region)
    WHERE reading_ts + INTERVAL 365 DAY > latest_ts
    GROUP BY ALL
),
judged AS (
    SELECT *, 100 * (baseline_tco2e - tonnes) / nullif(baseline_tco2e, 0) AS reduced,
           target_reduction_pct * (year(latest_ts) - baseline_year)
               / nullif(target_year - baseline_year, 0) AS required
    FROM years JOIN targets USING (facility_id) WHERE scope = 'facility'
)
SELECT facility_id, latest_ts, round(tonnes, 3) AS current_12mo_tco2e,
       round(reduced, 1) + 0 AS pct_reduction_so_far,
       round(required, 1) + 0 AS required_reduction_by_now_pct, reduced >= required AS on_track
FROM judged
