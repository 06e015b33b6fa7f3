-- The meter deliveries that name a meter and a whole hour which had begun when they arrived.
-- uses: meter_deliveries
SELECT * FROM meter_deliveries
WHERE facility_id IS NOT NULL AND meter_id IS NOT NULL
  AND reading_ts = date_trunc('hour', reading_ts) AND reading_ts <= received_ts
