-- uses: utc_readings
WITH hours AS (
    SELECT facility_id, meter_id, reading_ts, avg(electricity_kwh) AS e, avg(gas_kwh) AS g
    FROM utc_readings GROUP BY ALL
),
gaps AS (
    SELECT *, lead(e) OVER meter AS next_e, lead(g) OVER meter AS next_g,
           datediff('hour', reading_ts, lead(reading_ts) OVER meter) AS steps
    FROM hours
    WINDOW meter AS (PARTITION BY facility_id, meter_id ORDER BY reading_ts)
    QUALIFY steps BETWEEN 2 AND 7
)
SELECT facility_id, meter_id, reading_ts + to_hours(step) AS reading_ts,
       e + (next_e - e) * step / steps AS electricity_kwh,
       g + (next_g - g) * step / steps AS gas_kwh, 'estimate' AS source
FROM (SELECT *, unnest(range(1, steps)) AS step FROM gaps)
