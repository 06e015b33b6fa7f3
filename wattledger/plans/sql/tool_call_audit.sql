-- uses: logged_calls
SELECT date_trunc('month', called_at)::DATE AS month, caller, tool_name, count(*) AS n_calls,
       count(DISTINCT tool_input.facility) AS n_facilities,
       count(tool_input.facility) - count(facility_id) AS n_unknown,
       count(*) - count(DISTINCT [tool_input.facility, tool_input.start_date, tool_input.end_date])
           AS n_repeated,
       min(called_at) AS first_at, max(called_at) AS last_at
FROM logged_calls LEFT JOIN facilities ON facility_id = tool_input.facility
GROUP BY ALL
