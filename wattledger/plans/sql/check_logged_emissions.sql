-- uses: logged_results
WITH typed AS (
    SELECT call_id, [
        if(json_type(result, field) IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
           try_cast(json_extract_string(result, field) AS DOUBLE), NULL)
        FOR field IN ['scope1_tco2e', 'scope2_tco2e', 'total_tco2e', 'electricity_kwh', 'gas_kwh']
    ] AS figures
    FROM logged_results WHERE tool_name = 'compute_emissions'
)
SELECT call_id, figures[1] AS scope1_tco2e, figures[2] AS scope2_tco2e, figures[3] AS total_tco2e,
       figures[4] AS electricity_kwh, figures[5] AS gas_kwh,
       CASE WHEN list_count(figures) < 5 THEN 'unreadable'
            WHEN figures = [0, 0, 0, 0, 0] THEN 'no_data'
            WHEN list_min(figures) < 0 THEN 'negative'
            WHEN round(abs(total_tco2e - scope1_tco2e - scope2_tco2e), 3) > 0.002
                THEN 'scopes_differ'
            ELSE 'ok' END AS verdict
FROM typed
