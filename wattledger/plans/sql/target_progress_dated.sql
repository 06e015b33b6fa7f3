-- uses: utc_readings, site_spans
WITH recent AS (
    FROM utc_readings JOIN site_spans USING (facility_id) JOIN facilities USING (facility_id)
    WHERE reading_ts + INTERVAL 365 DAY > last_ts
),
versions AS (
    SELECT grid_region, fuel, day, max_by(kgco2e_per_kwh, (valid_from, kgco2e_per_kwh)) AS factor
    FROM (SELECT DISTINCT grid_region, reading_ts::DATE AS day FROM recent)
    JOIN factor_history USING (grid_region)
    WHERE day BETWEEN valid_from AND coalesce(valid_to, day)
    GROUP BY ALL
),
priced AS (
    SELECT r.*, power.factor + gas.factor IS NULL AS is_uncovered,
           coalesce(power.factor, usual_power.kgco2e_per_kwh) AS power_factor,
           coalesce(gas.factor, usual_gas.kgco2e_per_kwh) AS gas_factor
    FROM recent r
    LEFT JOIN versions power ON power.grid_region = r.grid_region
     AND power.fuel = 'electricity' AND power.day = r.reading_ts::DATE
    LEFT JOIN versions gas ON gas.grid_region = r.grid_region
     AND gas.fuel = 'gas' AND gas.day = r.reading_ts::DATE
    LEFT JOIN emission_factors usual_power
      ON usual_power.grid_region = r.grid_region AND usual_power.fuel = 'electricity'
    LEFT JOIN emission_factors usual_gas
      ON usual_gas.grid_region = r.grid_region AND usual_gas.fuel = 'gas'
),
years AS (
    SELECT facility_id, year(last_ts) AS this_year,
           sum(electricity_kwh * power_factor + gas_kwh * gas_factor) / 1000 AS tonnes,
           count(*) FILTER (is_uncovered) AS n_uncovered
    FROM priced GROUP BY ALL HAVING count(power_factor + gas_factor) = count(*)
),
judged AS (
    SELECT *, 100 * (baseline_tco2e - tonnes) / nullif(baseline_tco2e, 0) AS reduced,
           target_reduction_pct * (this_year - baseline_year)
               / nullif(target_year - baseline_year, 0) AS required
    FROM years JOIN targets USING (facility_id) WHERE scope = 'facility'
)
SELECT facility_id, baseline_year, baseline_tco2e, target_year, target_reduction_pct,
       round(tonnes, 3) AS current_12mo_tco2e, round(reduced, 1) + 0 AS pct_reduction_so_far,
       round(required, 1) + 0 AS required_reduction_by_now_pct, reduced >= required AS on_track,
       n_uncovered
FROM judged
