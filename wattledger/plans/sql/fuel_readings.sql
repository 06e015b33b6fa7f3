-- One row for each value of each reading.
-- uses: utc_readings
SELECT facility_id, reading_ts, 'electricity' AS fuel, electricity_kwh AS kwh
FROM utc_readings WHERE electricity_kwh IS NOT NULL
UNION ALL
SELECT facility_id, reading_ts, 'gas', gas_kwh FROM utc_readings WHERE gas_kwh IS NOT NULL
