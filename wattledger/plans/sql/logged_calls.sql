-- Each logged call once, timed in naive UTC.
SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(called_at)) AS called_at) FROM tool_calls
