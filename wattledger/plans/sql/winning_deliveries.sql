-- The last usable delivery of each meter-hour.
-- uses: usable_deliveries
SELECT * FROM usable_deliveries
QUALIFY row_number() OVER (
    PARTITION BY facility_id, meter_id, reading_ts ORDER BY received_ts DESC, delivery_id DESC
) = 1
