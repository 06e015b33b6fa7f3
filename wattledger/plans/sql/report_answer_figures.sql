-- All of the answer to a request for a report but its freely worded narrative.
-- uses: focused_questions, full_months, counted_readings, yoy_energy, diagnose_anomalies
-- uses: target_leaderboard
WITH asked AS (FROM focused_questions WHERE intent = 'report'),
months AS (
    SELECT facility_id, month, coalesce(sum(tonnes), 0) AS tonnes FROM counted_readings GROUP BY ALL
),
emitted AS (
    SELECT question_id, round(sum(tonnes), 3) AS total_tco2e,
           min(month) = min(start_date) AND last_day(max(month)) = max(end_date) AS is_whole
    FROM asked JOIN full_months USING (facility_id) JOIN months USING (facility_id, month)
    WHERE month BETWEEN start_date AND end_date
    GROUP BY ALL
),
latest AS (
    SELECT facility_id, max(month) AS month, round(arg_max(tonnes, month), 3) AS tonnes
    FROM full_months JOIN months USING (facility_id, month) GROUP BY ALL
),
findings AS (
    SELECT question_id, gap_pp, on_track,
           CASE WHEN d.diagnosis IS NOT NULL THEN d.diagnosis
                WHEN EXISTS (
                    FROM yoy_energy y
                    WHERE y.facility_id = q.facility_id AND ratio IS NOT NULL
                      AND month BETWEEN start_date AND end_date
                ) THEN 'clean'
                ELSE 'insufficient_history' END AS diagnosis
    FROM asked q
    JOIN target_leaderboard USING (facility_id)
    LEFT JOIN diagnose_anomalies d
      ON d.facility_id = q.facility_id AND first_month <= end_date AND last_month >= start_date
    WHERE start_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY question_id ORDER BY round(excess_kwh, 6) DESC, first_month, fuel, shape
    ) = 1
)
SELECT question_id, facility_id, start_date, end_date,
       CASE WHEN facility_id IS NULL THEN 'ask_facility' WHEN start_date IS NULL THEN 'ask_period'
            WHEN total_tco2e IS NULL THEN 'no_data' WHEN is_whole THEN 'ok'
            ELSE 'partial' END AS outcome,
       total_tco2e, diagnosis, gap_pp, on_track,
       if(outcome = 'no_data', month, NULL) AS fallback_month,
       if(outcome = 'no_data', tonnes, NULL) AS fallback_tco2e
FROM asked
LEFT JOIN emitted USING (question_id)
LEFT JOIN findings USING (question_id)
LEFT JOIN latest USING (facility_id)
