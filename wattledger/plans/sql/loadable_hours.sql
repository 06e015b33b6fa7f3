-- The last delivery of each key that the hourly load of 2026-04-04 09:07 can see.
-- uses: delivered_hours
SELECT * FROM delivered_hours
WHERE received_ts <= '2026-04-04 09:07' AND hour_ts < '2026-04-04 09:00'
QUALIFY row_number() OVER (
    PARTITION BY table_name, place, meter_id, hour_ts ORDER BY received_ts DESC, delivery_id DESC
) = 1
