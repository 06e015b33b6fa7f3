-- All of the answer to each question but its free wording.
-- uses: focused_questions, counted_readings, fallback_months, answer_energy_questions
-- uses: answer_target_questions, answer_diagnosis_questions, report_answer_figures
WITH months AS (
    SELECT facility_id, month, sum(scope1) AS scope1, sum(scope2) AS scope2, sum(tonnes) AS tonnes
    FROM counted_readings WHERE tonnes IS NOT NULL GROUP BY ALL
),
judged AS (
    SELECT q.*, full_month,
           CASE WHEN q.facility_id IS NULL THEN 'ask_facility'
                WHEN start_date IS NULL THEN 'ask_period'
                WHEN NOT EXISTS (
                    FROM months m
                    WHERE m.facility_id = q.facility_id AND month BETWEEN start_date AND end_date
                ) THEN if(full_month IS NULL, 'no_data', 'fallback')
                WHEN start_date >= first_ts AND end_date + 1 <= end_ts THEN 'ok'
                ELSE 'partial' END AS outcome
    FROM focused_questions q LEFT JOIN fallback_months USING (facility_id)
    WHERE intent = 'emissions'
),
answered AS (
    SELECT question_id, facility_id,
           if(outcome = 'fallback', full_month, start_date) AS answered_start,
           if(outcome = 'fallback', last_day(full_month), end_date) AS answered_end
    FROM judged WHERE outcome IN ('ok', 'partial', 'fallback')
),
emitted AS (
    SELECT question_id, answered_start, answered_end, round(sum(scope1), 3) AS scope1_tco2e,
           round(sum(scope2), 3) AS scope2_tco2e, round(sum(tonnes), 3) AS total_tco2e
    FROM answered JOIN months USING (facility_id)
    WHERE month BETWEEN answered_start AND answered_end
    GROUP BY ALL
),
outcomes AS (
    SELECT question_id, outcome FROM judged
    UNION ALL SELECT question_id, outcome FROM answer_energy_questions
    UNION ALL SELECT question_id, outcome FROM answer_target_questions
    UNION ALL SELECT question_id, outcome FROM answer_diagnosis_questions
    UNION ALL SELECT question_id, outcome FROM report_answer_figures
)
SELECT question_id, facility_id, start_date, end_date, coalesce(outcome, 'ask_intent') AS outcome,
       emitted.* EXCLUDE (question_id)
FROM focused_questions LEFT JOIN outcomes USING (question_id) LEFT JOIN emitted USING (question_id)
