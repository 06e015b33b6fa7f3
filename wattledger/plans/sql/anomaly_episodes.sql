-- uses: yoy_energy, flag_months
WITH unusual AS (
    SELECT y.*, 'spike' AS kind
    FROM yoy_energy y JOIN flag_months USING (facility_id, fuel, month) WHERE is_spike
    UNION ALL
    SELECT *, 'drift' FROM yoy_energy WHERE daily_ratio > 1.01
),
runs AS (
    SELECT facility_id, fuel, kind, run, count(*) AS n_months, min(month) AS first_month,
           max(month) AS last_month, sum(kwh) AS kwh, sum(prior_kwh) AS prior_kwh
    FROM (
        SELECT *, year(month) * 12 + month(month)
                  - row_number() OVER (PARTITION BY facility_id, fuel, kind ORDER BY month) AS run
        FROM unusual
    )
    GROUP BY ALL
),
series AS (SELECT facility_id, fuel, list(month) AS months FROM yoy_energy GROUP BY ALL)
SELECT facility_id, fuel,
       CASE WHEN kind = 'drift' THEN 'persistent_drift'
            WHEN list_contains(months, (last_month + INTERVAL 1 MONTH)::DATE) THEN 'bounded_spike'
            ELSE 'open_spike' END AS shape,
       first_month, last_month, kwh, prior_kwh, kwh - prior_kwh AS excess_kwh
FROM runs JOIN series USING (facility_id, fuel)
WHERE kind = 'spike' OR (n_months >= 6 AND last_month = list_max(months))
