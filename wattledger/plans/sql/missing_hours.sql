-- uses: utc_readings
WITH expected AS (
    SELECT facility_id,
           unnest(range(TIMESTAMP '2024-01-01', TIMESTAMP '2026-03-28', INTERVAL 1 HOUR))
               AS reading_ts
    FROM facilities
),
absent AS (
    SELECT *, reading_ts
              - to_hours(row_number() OVER (PARTITION BY facility_id ORDER BY reading_ts)) AS run
    FROM expected ANTI JOIN utc_readings USING (facility_id, reading_ts)
)
SELECT facility_id, min(reading_ts) AS gap_start, max(reading_ts) AS gap_end, count(*) AS n_hours
FROM absent
GROUP BY facility_id, run
