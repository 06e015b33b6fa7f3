-- uses: full_months, utc_readings, site_spans
WITH months AS (SELECT facility_id, max(month) AS last_full_month FROM full_months GROUP BY ALL),
years AS (
    SELECT facility_id, max(year(reading_ts))::INT AS last_full_year
    FROM utc_readings JOIN site_spans USING (facility_id)
    WHERE date_trunc('year', reading_ts) >= first_ts
      AND date_trunc('year', reading_ts) + INTERVAL 1 YEAR <= end_ts
    GROUP BY ALL
)
SELECT facility_id, coalesce(n_readings, 0) AS n_readings, first_ts, last_ts, last_full_month,
       last_full_year, datediff('hour', last_ts, TIMESTAMP '2026-03-28') AS lag_hours,
       CASE WHEN last_ts IS NULL THEN 'no_data'
            WHEN lag_hours > 48 THEN 'stale'
            WHEN first_ts + INTERVAL 365 DAY > end_ts THEN 'short_history'
            ELSE 'ok' END AS status
FROM facilities
LEFT JOIN site_spans USING (facility_id)
LEFT JOIN months USING (facility_id)
LEFT JOIN years USING (facility_id)
