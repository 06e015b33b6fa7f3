-- uses: counted_readings
SELECT facility_id, meter_id, reading_ts, grid_region, electricity_kwh, gas_kwh,
       electricity_factor, gas_factor,
       gas_kwh * gas_factor AS scope1_kg, electricity_kwh * electricity_factor AS scope2_kg
FROM counted_readings
