-- uses: tonnage_days, fallback_months
WITH inside AS (
    SELECT request_id, round(sum(tonnes), 3) AS total_tco2e
    FROM window_requests JOIN tonnage_days USING (facility_id)
    WHERE day BETWEEN start_date AND end_date
    GROUP BY ALL
)
SELECT request_id,
       CASE WHEN f.facility_id IS NULL THEN 'unknown_facility'
            WHEN total_tco2e IS NULL THEN if(full_month IS NULL, 'no_data', 'fallback')
            WHEN start_date >= first_ts AND end_date + 1 <= end_ts THEN 'ok'
            ELSE 'partial' END AS outcome,
       total_tco2e,
       if(outcome IN ('partial', 'fallback'), full_month, NULL) AS fallback_month,
       if(outcome IN ('partial', 'fallback'), full_month_tco2e, NULL) AS fallback_tco2e
FROM window_requests
LEFT JOIN facilities f USING (facility_id)
LEFT JOIN fallback_months USING (facility_id)
LEFT JOIN inside USING (request_id)
WHERE tool_name = 'compute_emissions'
