-- For feeds that are read in one batch, where the last delivery of each key is the one to land.
-- uses: delivered_hours
SELECT table_name, place, meter_id, hour_ts, landed_value
FROM delivered_hours
WHERE hour_ts <= received_ts
QUALIFY row_number() OVER (
    PARTITION BY table_name, place, meter_id, hour_ts ORDER BY received_ts DESC, delivery_id DESC
) = 1
