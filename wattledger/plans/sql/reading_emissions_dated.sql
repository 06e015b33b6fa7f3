-- uses: utc_readings, winning_factors
SELECT facility_id, meter_id, reading_ts,
       e.kgco2e_per_kwh AS electricity_factor, g.kgco2e_per_kwh AS gas_factor,
       gas_kwh * gas_factor AS scope1_kg, electricity_kwh * electricity_factor AS scope2_kg,
       electricity_factor IS NULL OR gas_factor IS NULL AS missing_factor
FROM (SELECT *, reading_ts::DATE AS day FROM utc_readings)
LEFT JOIN (FROM winning_factors WHERE fuel = 'electricity') e USING (facility_id, day)
LEFT JOIN (FROM winning_factors WHERE fuel = 'gas') g USING (facility_id, day)
