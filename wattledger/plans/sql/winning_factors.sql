-- The factor version that applies to each site, fuel and day with readings.
-- uses: utc_readings
SELECT facility_id, day, fuel, kgco2e_per_kwh
FROM (SELECT DISTINCT facility_id, reading_ts::DATE AS day FROM utc_readings)
JOIN facilities USING (facility_id)
JOIN factor_history USING (grid_region)
WHERE day >= valid_from AND (valid_to IS NULL OR day <= valid_to)
QUALIFY row_number() OVER (
    PARTITION BY facility_id, day, fuel ORDER BY valid_from DESC, kgco2e_per_kwh DESC
) = 1
