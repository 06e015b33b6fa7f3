-- uses: focused_questions, utc_readings, site_spans, full_months
WITH wanted AS (SELECT * EXCLUDE (intent) FROM focused_questions WHERE intent = 'energy'),
days AS (
    SELECT facility_id, reading_ts::DATE AS day, sum(COLUMNS('_kwh$'))
    FROM utc_readings GROUP BY ALL
),
inside AS (
    SELECT question_id, count(*) AS n_days, round(sum(COLUMNS('_kwh$')), 1)
    FROM wanted JOIN days USING (facility_id)
    WHERE day BETWEEN start_date AND end_date
    GROUP BY ALL
),
latest AS (
    SELECT facility_id, month,
           round(sum(electricity_kwh), 1) AS power, round(sum(gas_kwh), 1) AS gas
    FROM days JOIN (SELECT facility_id, max(month) AS month FROM full_months GROUP BY ALL)
        USING (facility_id)
    WHERE day BETWEEN month AND last_day(month)
    GROUP BY ALL
)
SELECT wanted.*,
       CASE WHEN wanted.facility_id IS NULL THEN 'ask_facility'
            WHEN start_date IS NULL THEN 'ask_period'
            WHEN start_date > '2026-03-28' THEN 'future'
            WHEN first_ts >= end_date + 1 THEN 'pre_history'
            WHEN last_ts < '2026-03-26' AND end_date + 1 > end_ts THEN 'stale_feed'
            WHEN n_days IS NULL THEN 'no_data'
            WHEN start_date < first_ts OR end_date + 1 > end_ts THEN 'partial'
            ELSE 'ok' END AS outcome,
       electricity_kwh, gas_kwh,
       if(outcome IN ('ok', 'ask_period'), NULL, month) AS fallback_month,
       if(outcome IN ('ok', 'ask_period'), NULL, power) AS fallback_electricity_kwh,
       if(outcome IN ('ok', 'ask_period'), NULL, gas) AS fallback_gas_kwh
FROM wanted
LEFT JOIN site_spans USING (facility_id)
LEFT JOIN latest USING (facility_id)
LEFT JOIN inside USING (question_id)
