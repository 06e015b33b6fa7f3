-- uses: stored_hours, loadable_hours
WITH stored AS (
    SELECT table_name, count(hour_ts) AS rows_before, max(hour_ts) AS stored_through
    FROM (VALUES ('energy_readings'), ('weather')) names (table_name)
    LEFT JOIN stored_hours USING (table_name)
    GROUP BY ALL
)
SELECT s.table_name, rows_before, count(hour_ts) AS rows_added,
       rows_before + count(hour_ts) AS rows_after,
       greatest(stored_through, max(hour_ts)) AS last_ts,
       coalesce(sum(landed_value), 0) AS added_sum
FROM stored s
LEFT JOIN loadable_hours l
  ON l.table_name = s.table_name AND coalesce(hour_ts > stored_through, hour_ts >= '2024-01-01')
GROUP BY s.table_name, rows_before, stored_through
