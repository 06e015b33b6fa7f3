-- uses: meter_deliveries
SELECT delivery_id,
       CASE WHEN facility_id IS NULL OR meter_id IS NULL OR reading_ts IS NULL THEN 'missing_key'
            WHEN facility_id NOT IN (SELECT facility_id FROM facilities) THEN 'unknown_facility'
            WHEN reading_ts <> date_trunc('hour', reading_ts) THEN 'off_hour'
            WHEN reading_ts > received_ts THEN 'future'
            WHEN electricity_kwh IS NULL AND gas_kwh IS NULL THEN 'no_values'
            WHEN electricity_kwh < 0 OR gas_kwh < 0 THEN 'negative'
            WHEN source IS NULL OR lower(trim(source, ' ')) NOT IN ('meter', 'estimate')
                THEN 'bad_source'
            ELSE 'ok' END AS verdict,
       received_ts > reading_ts + INTERVAL 2 HOUR AS is_late,
       n_copies
FROM meter_deliveries
JOIN (SELECT delivery_id, count(*) AS n_copies FROM reading_feed GROUP BY ALL) USING (delivery_id)
