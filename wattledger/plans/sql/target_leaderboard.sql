-- uses: feed_status, target_progress
WITH sites AS (
    SELECT facility_id, name, on_track, pct_reduction_so_far, required_reduction_by_now_pct,
           round(required_reduction_by_now_pct - pct_reduction_so_far, 1) AS gap_pp,
           CASE WHEN status <> 'ok' THEN status WHEN gap_pp IS NULL THEN 'no_progress' END
               AS data_gap
    FROM facilities
    JOIN feed_status USING (facility_id)
    LEFT JOIN target_progress USING (facility_id)
)
SELECT *, CASE WHEN data_gap IS NULL THEN row_number() OVER worst_first END AS gap_rank
FROM sites
WINDOW worst_first AS (PARTITION BY data_gap ORDER BY gap_pp DESC, facility_id)
