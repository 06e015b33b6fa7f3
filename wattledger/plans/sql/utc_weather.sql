-- The weather, timed in naive UTC.
SELECT * REPLACE (make_timestamp(epoch_us(weather_ts)) AS weather_ts) FROM weather
