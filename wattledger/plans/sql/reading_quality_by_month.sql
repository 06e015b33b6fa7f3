-- uses: utc_readings
WITH meter_hours AS (
    SELECT facility_id, date_trunc('month', reading_ts)::DATE AS month, meter_id, reading_ts,
           count(*) AS n,
           count(*) FILTER (lower(trim(source, ' ')) = 'estimate') AS estimated,
           count(*) FILTER (electricity_kwh IS NULL OR gas_kwh IS NULL) AS incomplete,
           count(*) FILTER (electricity_kwh < 0 OR gas_kwh < 0) AS negative,
           count(DISTINCT [electricity_kwh, gas_kwh]) AS versions
    FROM utc_readings GROUP BY ALL
)
SELECT facility_id, month, sum(n)::BIGINT AS n_rows,
       count(DISTINCT reading_ts) / (24 * day(last_day(month))) AS coverage,
       sum(estimated)::BIGINT AS n_estimated, sum(incomplete)::BIGINT AS n_null,
       sum(negative)::BIGINT AS n_negative, sum(n - 1)::BIGINT AS n_surplus,
       count(*) FILTER (versions > 1) AS n_conflicts
FROM meter_hours
GROUP BY facility_id, month
