-- Every reading with its site's region and factors, and its tonnes if it has any.
-- uses: utc_readings
SELECT r.*, f.grid_region,
       f.facility_id IS NOT NULL AS is_listed,
       e.kgco2e_per_kwh AS electricity_factor,
       g.kgco2e_per_kwh AS gas_factor,
       (r.electricity_kwh * electricity_factor + r.gas_kwh * gas_factor) / 1000 AS tonnes,
       date_trunc('month', r.reading_ts::TIMESTAMP)::DATE AS month
FROM utc_readings r
LEFT JOIN facilities f USING (facility_id)
LEFT JOIN (FROM emission_factors WHERE fuel = 'electricity') e USING (grid_region)
LEFT JOIN (FROM emission_factors WHERE fuel = 'gas') g USING (grid_region)
