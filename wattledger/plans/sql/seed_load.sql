-- uses: table_counts, baseline_targets, utc_weather, utc_readings
SELECT * FROM table_counts WHERE table_name IN ('facilities', 'emission_factors')
UNION ALL
SELECT 'targets', count(*), NULL, NULL, sum(baseline_tco2e) FROM baseline_targets
UNION ALL
SELECT 'weather', count(*), min(weather_ts), max(weather_ts), sum(temp_c)
FROM utc_weather WHERE weather_ts >= '2024-01-01' AND weather_ts < '2026-03-28'
UNION ALL
SELECT 'energy_readings', count(*), min(reading_ts), max(reading_ts), sum(electricity_kwh)
FROM utc_readings WHERE reading_ts >= '2024-01-01' AND reading_ts < '2026-03-28'
