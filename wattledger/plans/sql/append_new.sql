-- uses: stored_hours, loadable_hours
WITH series AS (
    SELECT table_name, place, meter_id, max(hour_ts) AS stored_through
    FROM stored_hours GROUP BY ALL
),
afterwards AS (
    SELECT table_name, hour_ts, false AS is_new, NULL AS landed_value FROM stored_hours
    UNION ALL
    SELECT table_name, hour_ts, true, landed_value
    FROM loadable_hours LEFT JOIN series USING (table_name, place, meter_id)
    WHERE coalesce(hour_ts > stored_through, hour_ts >= '2024-01-01')
)
SELECT table_name, count(*) FILTER (NOT is_new) AS rows_before,
       count(*) FILTER (is_new) AS rows_added, count(hour_ts) AS rows_after,
       max(hour_ts) AS last_ts, coalesce(sum(landed_value), 0) AS added_sum
FROM (VALUES ('energy_readings'), ('weather')) names (table_name)
LEFT JOIN afterwards USING (table_name)
GROUP BY ALL
