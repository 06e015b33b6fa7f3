-- uses: yoy_energy, focused_questions, diagnose_anomalies
SELECT question_id, q.facility_id, start_date, end_date,
       CASE WHEN q.facility_id IS NULL THEN 'ask_facility'
            WHEN start_date IS NULL THEN 'ask_period'
            WHEN diagnosis IS NOT NULL THEN diagnosis
            WHEN EXISTS (
                FROM yoy_energy y
                WHERE y.facility_id = q.facility_id AND ratio IS NOT NULL
                  AND month BETWEEN start_date AND end_date
            ) THEN 'clean'
            ELSE 'insufficient_history' END AS outcome,
       fuel, first_month, last_month, energy_change, weather_change, confidence
FROM (FROM focused_questions WHERE intent = 'diagnose') q
LEFT JOIN diagnose_anomalies d
  ON d.facility_id = q.facility_id AND first_month <= end_date AND last_month >= start_date
QUALIFY row_number() OVER (
    PARTITION BY question_id ORDER BY round(excess_kwh, 6) DESC, first_month, fuel, shape
) = 1
