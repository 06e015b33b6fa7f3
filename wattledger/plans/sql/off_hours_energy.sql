-- uses: hourly_loads
WITH loads AS (
    SELECT facility_id, date_trunc('month', reading_ts)::DATE AS month, kwh,
           isodow(reading_ts) <= 5 AND CASE type
               WHEN 'office' THEN hour(reading_ts) BETWEEN 8 AND 18
               ELSE hour(reading_ts) BETWEEN 7 AND 19 END AS is_working
    FROM hourly_loads JOIN facilities USING (facility_id)
    WHERE type IN ('office', 'warehouse')
)
SELECT facility_id, month,
       coalesce(sum(kwh) FILTER (is_working), 0) AS working_kwh,
       coalesce(sum(kwh) FILTER (NOT is_working), 0) AS off_kwh,
       CASE WHEN sum(kwh) > 0 THEN off_kwh / sum(kwh) END AS off_share,
       CASE WHEN working_kwh > 0
            THEN avg(kwh) FILTER (NOT is_working) / avg(kwh) FILTER (is_working)
       END AS off_to_working
FROM loads
GROUP BY facility_id, month
