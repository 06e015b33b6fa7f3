-- uses: utc_readings
WITH hours AS (
    SELECT facility_id, meter_id, reading_ts, max(electricity_kwh) AS stuck_kwh
    FROM utc_readings WHERE electricity_kwh IS NOT NULL GROUP BY ALL
),
runs AS (
    SELECT *, reading_ts - to_hours(
               row_number() OVER (PARTITION BY facility_id, meter_id, stuck_kwh ORDER BY reading_ts)
           ) AS run
    FROM hours
)
SELECT facility_id, meter_id, min(reading_ts) AS first_ts, max(reading_ts) AS last_ts,
       count(*) AS n_hours, stuck_kwh
FROM runs
GROUP BY facility_id, meter_id, stuck_kwh, run
HAVING count(*) >= 12
