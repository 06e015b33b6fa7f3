-- uses: hourly_loads
WITH portfolio AS (
    SELECT date_trunc('month', reading_ts)::DATE AS month,
           first(reading_ts ORDER BY kwh DESC, reading_ts) AS portfolio_peak_ts
    FROM (SELECT reading_ts, round(sum(kwh), 3) AS kwh FROM hourly_loads GROUP BY ALL)
    GROUP BY ALL
),
loads AS (
    SELECT facility_id, reading_ts, date_trunc('month', reading_ts)::DATE AS month,
           round(kwh, 3) AS kwh
    FROM hourly_loads
)
SELECT facility_id, month, first(reading_ts ORDER BY kwh DESC, reading_ts) AS peak_ts,
       max(kwh) AS peak_kwh, CASE WHEN max(kwh) > 0 THEN avg(kwh) / max(kwh) END AS load_factor,
       portfolio_peak_ts, max(kwh) FILTER (reading_ts = portfolio_peak_ts) AS coincident_kwh
FROM loads JOIN portfolio USING (month)
GROUP BY facility_id, month, portfolio_peak_ts
