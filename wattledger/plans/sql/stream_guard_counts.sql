-- uses: flag_silent_results, logged_calls
SELECT called_at::DATE AS day, tool_name, count(*) AS n_calls,
       count(*) FILTER (all_zero) AS n_all_zero, count(*) FILTER (empty_result) AS n_empty,
       count(*) FILTER (future_window) AS n_future
FROM flag_silent_results JOIN logged_calls USING (call_id)
GROUP BY ALL
