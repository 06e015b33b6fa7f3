-- uses: winning_deliveries
SELECT facility_id, meter_id, reading_ts, electricity_kwh, gas_kwh, source, delivery_id, received_ts
FROM winning_deliveries
