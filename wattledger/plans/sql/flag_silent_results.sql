-- uses: logged_calls
WITH calls AS (
    SELECT call_id, called_at, translate(coalesce(tool_response, ''), '\" ', '') AS rest,
           if(tool_input.end_date <> '', tool_input.end_date, tool_input.start_date) AS bound
    FROM logged_calls
    WHERE tool_name IN ('compute_emissions', 'query_energy', 'target_progress')
)
SELECT call_id,
       regexp_matches(rest, 'total_tco2e:0(\.0+)?([^.0-9]|$)')
           AND regexp_matches(rest, 'electricity_kwh:0(\.0+)?([^.0-9]|$)') AS all_zero,
       regexp_matches(rest, '\[\[(\{\}|null|\[\])\]\]') AS empty_result,
       coalesce(
           regexp_full_match(bound, '\d{4}-\d\d-\d\d')
               AND try_cast(bound AS DATE) > called_at::DATE,
           false
       ) AS future_window,
       all_zero OR empty_result OR future_window AS flagged
FROM calls
