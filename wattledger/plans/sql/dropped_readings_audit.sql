-- uses: factored_readings
WITH judged AS (
    SELECT *,
           CASE WHEN NOT is_listed THEN 'unknown_facility'
                WHEN grid_region IS NULL THEN 'no_region'
                WHEN electricity_factor IS NULL THEN 'no_electricity_factor'
                WHEN gas_factor IS NULL THEN 'no_gas_factor'
                WHEN electricity_kwh IS NULL AND gas_kwh IS NULL THEN 'no_values'
                WHEN electricity_kwh IS NULL OR gas_kwh IS NULL THEN 'one_value'
                ELSE 'counted' END AS reason
    FROM factored_readings
)
SELECT facility_id, reason, count(*) AS n_readings, coalesce(sum(COLUMNS('_kwh$')), 0),
       min(reading_ts) AS first_ts, max(reading_ts) AS last_ts
FROM judged
GROUP BY ALL
