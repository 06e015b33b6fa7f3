-- Each temperature delivery once, timed in naive UTC.
SELECT DISTINCT * REPLACE (
    make_timestamp(epoch_us(received_ts)) AS received_ts,
    make_timestamp(epoch_us(weather_ts)) AS weather_ts
)
FROM weather_feed
