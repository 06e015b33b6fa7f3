-- uses: resolved_questions, resolve_facilities, resolve_periods
WITH tidied AS (
    SELECT question_id, session_id, asked_at, make_timestamp(epoch_us(asked_at)) AS asked,
           lower(trim(regexp_replace(coalesce(period_text, ''), '[[:space:]]+', ' ', 'g'), ' '))
               AS typed,
           regexp_replace(regexp_replace(typed, '^and ', ''), '\?$', '') AS phrase,
           regexp_extract(phrase, '^(?:(\w+) )?([1-9][0-9]{3})$', 1) AS part,
           try_cast(regexp_extract(phrase, '^(?:(\w+) )?([1-9][0-9]{3})$', 2) AS INT) AS in_year,
           [lower(monthname(make_date(2000, m, 1))) FOR m IN range(1, 13)] AS month_names
    FROM questions
),
labelled AS (
    SELECT *, list_position(month_names, phrase) AS bare_month,
           list_position(month_names, part) AS month_no,
           coalesce(
               list_position(['q1', 'q2', 'q3', 'q4'], part) * 3 - 2,
               list_position(['spring', 'summer', 'autumn', 'winter'], part) * 3,
               if(part = 'fall', 9, NULL)
           ) AS first_of_three,
           CASE WHEN phrase IN ('this month', 'this month so far') THEN date_trunc('month', asked)
                WHEN phrase = 'last month' THEN date_trunc('month', asked) - INTERVAL 1 MONTH
                WHEN phrase = 'last year' THEN date_trunc('year', asked) - INTERVAL 1 YEAR
                WHEN phrase <> 'winter 9999' THEN make_date(
                    in_year, coalesce(month_no, first_of_three, if(part = '', 1, NULL)), 1
                )
           END::DATE AS dated_start,
           CASE WHEN first_of_three IS NOT NULL THEN 3
                WHEN phrase = 'last year' OR phrase = in_year::VARCHAR THEN 12
                ELSE 1 END AS n_months
    FROM tidied
),
-- A month without a year hands on the year that it got itself.
stated AS (
    SELECT *, coalesce(dated_start, make_date(coalesce(
               last_value(year(dated_start) IGNORE NULLS) OVER so_far,
               first_value(if(bare_month IS NULL, NULL, year(asked)) IGNORE NULLS) OVER so_far
           ), bare_month, 1)) AS own_start
    FROM labelled
    WINDOW so_far AS (PARTITION BY session_id ORDER BY asked_at, question_id)
),
remembered AS (
    SELECT question_id, own_start, last_value(
               if(own_start IS NULL, NULL, [own_start, (own_start + to_months(n_months))::DATE - 1])
               IGNORE NULLS
           ) OVER (PARTITION BY session_id ORDER BY asked_at, question_id) AS dates
    FROM stated
),
sourced AS (
    SELECT question_id,
           CASE WHEN own_start IS NOT NULL THEN 'stated' WHEN NOT defaulted THEN 'unknown'
                WHEN dates IS NULL THEN 'default' ELSE 'carried' END AS period_source,
           if(period_source = 'unknown', NULL, coalesce(dates, [start_date, end_date])) AS period
    FROM remembered JOIN resolve_periods USING (question_id)
)
SELECT question_id, q.facility_id, status = 'none' AND q.facility_id IS NOT NULL AS site_carried,
       period[1] AS start_date, period[2] AS end_date, period_source
FROM sourced
JOIN resolved_questions q USING (question_id)
JOIN resolve_facilities USING (question_id)
