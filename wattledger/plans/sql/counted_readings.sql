-- The readings that count towards emissions, with their tonnes by scope.
-- uses: factored_readings
SELECT *,
       gas_kwh * gas_factor / 1000 AS scope1,
       electricity_kwh * electricity_factor / 1000 AS scope2
FROM factored_readings
WHERE electricity_factor IS NOT NULL AND gas_factor IS NOT NULL
