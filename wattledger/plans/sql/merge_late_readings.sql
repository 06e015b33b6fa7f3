-- uses: utc_readings, winning_deliveries
WITH merged AS (
    SELECT facility_id, reading_ts, electricity_kwh, gas_kwh, 'kept' AS origin
    FROM utc_readings ANTI JOIN winning_deliveries USING (facility_id, meter_id, reading_ts)
    UNION ALL
    SELECT facility_id, reading_ts, electricity_kwh, gas_kwh, 'inserted'
    FROM winning_deliveries ANTI JOIN utc_readings USING (facility_id, meter_id, reading_ts)
    UNION ALL
    SELECT facility_id, reading_ts, electricity_kwh, gas_kwh, 'replaced'
    FROM winning_deliveries SEMI JOIN utc_readings USING (facility_id, meter_id, reading_ts)
)
SELECT facility_id, date_trunc('month', reading_ts)::DATE AS month, count(*) AS n_rows,
       count(*) FILTER (origin = 'inserted') AS n_inserted,
       count(*) FILTER (origin = 'replaced') AS n_replaced,
       sum(electricity_kwh) AS electricity_kwh, sum(gas_kwh) AS gas_kwh
FROM merged
GROUP BY ALL
