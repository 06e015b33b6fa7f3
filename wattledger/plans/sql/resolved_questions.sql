-- The site and dates of each question, taken from earlier ones where it is a follow-up.
-- uses: resolve_facilities, resolve_periods
WITH remembered AS (
    SELECT question_id, intent,
           if(status = 'none', last_value(facility_id IGNORE NULLS) OVER earlier, facility_id)
               AS site,
           last_value(
               if(defaulted OR start_date IS NULL, NULL, [start_date, end_date]) IGNORE NULLS
           ) OVER earlier AS earlier_dates,
           if(defaulted AND earlier_dates IS NOT NULL, earlier_dates, [start_date, end_date])
               AS dates
    FROM questions
    JOIN resolve_facilities USING (question_id)
    JOIN resolve_periods USING (question_id)
    WINDOW earlier AS (
        PARTITION BY session_id ORDER BY asked_at, question_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT question_id, intent, site AS facility_id, dates[1] AS start_date, dates[2] AS end_date
FROM remembered
