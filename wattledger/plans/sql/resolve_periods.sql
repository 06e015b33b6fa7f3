WITH tidied AS (
    SELECT question_id, make_timestamp(epoch_us(asked_at)) AS asked,
           lower(trim(regexp_replace(coalesce(period_text, ''), '[[:space:]]+', ' ', 'g'), ' '))
               AS typed,
           typed = '' AS defaulted,
           CASE WHEN NOT defaulted THEN typed WHEN intent = 'report' THEN 'last year'
                ELSE 'last month' END AS phrase,
           regexp_extract(phrase, '^(?:(\w+) )?([1-9][0-9]{3})$', 1) AS part,
           try_cast(regexp_extract(phrase, '^(?:(\w+) )?([1-9][0-9]{3})$', 2) AS INT) AS in_year,
           list_position([lower(monthname(make_date(2000, m, 1))) FOR m IN range(1, 13)], part)
               AS month_no,
           list_position(['q1', 'q2', 'q3', 'q4'], part) AS quarter_no
    FROM questions
)
SELECT question_id,
       CASE WHEN phrase IN ('this month', 'last month') OR month_no IS NOT NULL THEN 'month'
            WHEN quarter_no IS NOT NULL THEN 'quarter'
            WHEN phrase = 'last year' OR (part = '' AND in_year IS NOT NULL) THEN 'year'
            ELSE 'unknown' END AS grain,
       CASE WHEN phrase = 'this month' THEN date_trunc('month', asked)
            WHEN phrase = 'last month' THEN date_trunc('month', asked) - INTERVAL 1 MONTH
            WHEN phrase = 'last year' THEN date_trunc('year', asked) - INTERVAL 1 YEAR
            WHEN grain <> 'unknown'
                THEN make_date(in_year, coalesce(month_no, quarter_no * 3 - 2, 1), 1)
       END::DATE AS start_date,
       (start_date + to_months(CASE grain WHEN 'month' THEN 1 WHEN 'quarter' THEN 3 ELSE 12 END))
           ::DATE - 1 AS end_date,
       defaulted
FROM tidied
