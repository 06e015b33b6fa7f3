-- The readings, timed in naive UTC.
SELECT * REPLACE (make_timestamp(epoch_us(reading_ts)) AS reading_ts) FROM energy_readings
