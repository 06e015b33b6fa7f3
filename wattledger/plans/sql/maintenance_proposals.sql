-- uses: diagnose_anomalies, daily_fault_windows, flag_months
WITH normal AS (
    SELECT facility_id, fuel, max(month) AS last_normal_month
    FROM flag_months WHERE NOT is_spike GROUP BY ALL
),
faults AS (
    SELECT d.facility_id, d.fuel, first_month, last_month, min(w.first_day) AS first_day,
           max(w.last_day) AS last_day,
           coalesce(last_normal_month < last_month, true) AS is_open, confidence,
           round(d.excess_kwh, 1) AS excess_kwh,
           round(d.excess_kwh * kgco2e_per_kwh / 1000, 3) AS excess_tco2e, 'DRAFT' AS status
    FROM diagnose_anomalies d
    LEFT JOIN normal USING (facility_id, fuel)
    LEFT JOIN facilities USING (facility_id)
    LEFT JOIN emission_factors USING (grid_region, fuel)
    LEFT JOIN daily_fault_windows w
      ON w.facility_id = d.facility_id AND d.fuel = 'electricity'
     AND w.first_day < last_month + INTERVAL 1 MONTH AND w.last_day >= first_month
    WHERE diagnosis = 'likely_equipment_fault'
    GROUP BY ALL
)
SELECT *, row_number() OVER (
    ORDER BY is_open DESC, excess_tco2e DESC NULLS LAST, facility_id, fuel, first_month
) AS priority
FROM faults
