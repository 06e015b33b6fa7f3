-- uses: meter_deliveries
SELECT f.facility_id, count(delivery_id) AS n_deliveries,
       count(*) FILTER (received_ts > reading_ts + INTERVAL 2 HOUR) AS n_late,
       max(reading_ts) AS last_ts,
       max(epoch_us(received_ts) - epoch_us(reading_ts)) / 3.6e9 AS max_delay_hours,
       CASE WHEN last_ts IS NULL THEN 'silent'
            WHEN last_ts + INTERVAL 48 HOUR < (SELECT max(received_ts) FROM meter_deliveries)
                THEN 'stale'
            ELSE 'ok' END AS status
FROM facilities f
LEFT JOIN (FROM meter_deliveries WHERE reading_ts <= received_ts) USING (facility_id)
GROUP BY f.facility_id
