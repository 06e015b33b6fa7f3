-- uses: usable_deliveries, utc_readings
WITH firsts AS (
    SELECT * FROM usable_deliveries
    QUALIFY row_number() OVER (
        PARTITION BY facility_id, meter_id, reading_ts ORDER BY received_ts, delivery_id
    ) = 1
),
everything AS (
    SELECT facility_id, reading_ts, electricity_kwh, gas_kwh, false AS is_added FROM utc_readings
    UNION ALL
    SELECT facility_id, reading_ts, electricity_kwh, gas_kwh, true
    FROM firsts ANTI JOIN utc_readings USING (facility_id, meter_id, reading_ts)
)
SELECT facility_id, date_trunc('month', reading_ts)::DATE AS month,
       sum(electricity_kwh) AS electricity_kwh, sum(gas_kwh) AS gas_kwh,
       count(*) AS n_readings, count(*) FILTER (is_added) AS n_added
FROM everything
GROUP BY ALL
