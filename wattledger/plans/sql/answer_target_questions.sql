-- uses: focused_questions, target_leaderboard
SELECT question_id, facility_id,
       CASE WHEN facility_id IS NULL THEN 'ask_facility' WHEN gap_rank IS NULL THEN data_gap
            WHEN on_track THEN 'on_track' ELSE 'behind' END AS outcome,
       pct_reduction_so_far, required_reduction_by_now_pct, gap_pp
FROM focused_questions LEFT JOIN target_leaderboard USING (facility_id)
WHERE intent = 'target'
