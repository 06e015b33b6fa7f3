-- uses: fuel_readings, full_months
WITH months AS (
    SELECT * FROM (
        SELECT facility_id, fuel, date_trunc('month', reading_ts)::DATE AS month, sum(kwh) AS kwh
        FROM fuel_readings GROUP BY ALL
    ) SEMI JOIN full_months USING (facility_id, month)
)
SELECT m.*, p.kwh AS prior_kwh, CASE WHEN p.kwh > 0 THEN m.kwh / p.kwh END AS ratio,
       100 * (ratio - 1) AS pct_change,
       CASE WHEN p.kwh > 0
            THEN (m.kwh / day(last_day(m.month))) / (p.kwh / day(last_day(p.month)))
       END AS daily_ratio
FROM months m
LEFT JOIN months p
  ON p.facility_id = m.facility_id AND p.fuel = m.fuel AND p.month + INTERVAL 1 YEAR = m.month
