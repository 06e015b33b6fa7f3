WITH asked AS (
    SELECT question_id,
           [lower(w) FOR w IN regexp_extract_all(coalesce(facility_text, ''), '[\pL\p{Nd}]+')
            IF lower(w) <> 'the'] AS words
    FROM questions
),
sites AS (
    SELECT facility_id,
           [lower(w) FOR w IN
            regexp_extract_all(concat_ws(' ', facility_id, name, city, type), '[\pL\p{Nd}]+')]
               AS site_words
    FROM facilities
),
found AS (
    SELECT words, count(facility_id) AS n_candidates, min(facility_id) AS candidate
    FROM (SELECT DISTINCT words FROM asked)
    LEFT JOIN sites ON len(words) > 0 AND list_has_all(site_words, words)
    GROUP BY ALL
)
SELECT question_id,
       CASE WHEN len(words) = 0 THEN 'none' WHEN n_candidates = 0 THEN 'unknown'
            WHEN n_candidates = 1 THEN 'matched' ELSE 'ambiguous' END AS status,
       n_candidates, CASE WHEN n_candidates = 1 THEN candidate END AS facility_id
FROM asked JOIN found USING (words)
