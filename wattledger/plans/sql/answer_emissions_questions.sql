-- uses: resolved_questions, tonnage_days, fallback_months
WITH wanted AS (SELECT * EXCLUDE (intent) FROM resolved_questions WHERE intent = 'emissions'),
inside AS (
    SELECT question_id, round(sum(tonnes), 3) AS total_tco2e
    FROM wanted JOIN tonnage_days USING (facility_id)
    WHERE day BETWEEN start_date AND end_date
    GROUP BY ALL
)
SELECT wanted.*,
       CASE WHEN wanted.facility_id IS NULL THEN 'ask_facility'
            WHEN start_date IS NULL THEN 'ask_period'
            WHEN total_tco2e IS NULL THEN if(full_month IS NULL, 'no_data', 'fallback')
            WHEN start_date >= first_ts AND end_date + 1 <= end_ts THEN 'ok'
            ELSE 'partial' END AS outcome,
       total_tco2e,
       if(outcome IN ('partial', 'fallback'), full_month, NULL) AS fallback_month,
       if(outcome IN ('partial', 'fallback'), full_month_tco2e, NULL) AS fallback_tco2e
FROM wanted
LEFT JOIN fallback_months USING (facility_id)
LEFT JOIN inside USING (question_id)
