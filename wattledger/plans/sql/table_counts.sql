-- uses: utc_weather, utc_readings
SELECT 'facilities' AS table_name, count(*) AS n_rows, NULL::TIMESTAMP AS first_ts,
       NULL::TIMESTAMP AS last_ts, sum(floor_area_sqm)::DOUBLE AS value_sum
FROM facilities
UNION ALL
SELECT 'emission_factors', count(*), NULL, NULL, sum(kgco2e_per_kwh) FROM emission_factors
UNION ALL
SELECT 'targets', count(*), NULL, NULL, sum(baseline_tco2e) FROM targets
UNION ALL
SELECT 'weather', count(*), min(weather_ts), max(weather_ts), sum(temp_c) FROM utc_weather
UNION ALL
SELECT 'energy_readings', count(*), min(reading_ts), max(reading_ts), sum(electricity_kwh)
FROM utc_readings
