-- Each meter delivery once, timed in naive UTC.
SELECT DISTINCT * REPLACE (
    make_timestamp(epoch_us(received_ts)) AS received_ts,
    make_timestamp(epoch_us(reading_ts)) AS reading_ts
)
FROM reading_feed
