-- uses: utc_readings, site_spans
WITH days AS (
    SELECT facility_id, reading_ts::DATE AS day, count(*) AS n, count(DISTINCT reading_ts) AS hours
    FROM utc_readings GROUP BY ALL
),
inside AS (
    SELECT request_id, sum(n)::BIGINT AS n, sum(hours)::BIGINT AS hours
    FROM window_requests JOIN days USING (facility_id)
    WHERE day BETWEEN start_date AND end_date
    GROUP BY ALL
)
SELECT request_id,
       CASE WHEN f.facility_id IS NULL THEN 'unknown_facility'
            WHEN start_date IS NULL OR end_date IS NULL OR start_date > end_date
                THEN 'invalid_window'
            WHEN start_date > '2026-03-28' THEN 'future'
            WHEN first_ts >= end_date + 1 THEN 'pre_history'
            WHEN last_ts < '2026-03-26' AND end_date + 1 > end_ts THEN 'stale_feed'
            WHEN n IS NULL THEN 'no_data'
            WHEN start_date < first_ts OR end_date + 1 > end_ts THEN 'partial'
            ELSE 'ok' END AS status,
       if(status IN ('unknown_facility', 'invalid_window'), NULL, coalesce(n, 0)) AS n_readings,
       if(status IN ('unknown_facility', 'invalid_window'), NULL, coalesce(hours, 0)) AS n_hours
FROM window_requests
LEFT JOIN facilities f USING (facility_id)
LEFT JOIN site_spans USING (facility_id)
LEFT JOIN inside USING (request_id)
