-- uses: anomaly_episodes, yoy_weather
WITH episodes AS (
    SELECT a.*, datediff('month', first_month, last_month) + 1 AS n_months,
           count(w.degree_hours + w.prior_degree_hours) AS n_known,
           sum(w.degree_hours) AS recent, sum(w.prior_degree_hours) AS earlier
    FROM anomaly_episodes a
    LEFT JOIN yoy_weather w
      ON w.facility_id = a.facility_id AND w.fuel = a.fuel
     AND w.month BETWEEN first_month AND last_month
    GROUP BY ALL
),
judged AS (
    SELECT *, kwh / prior_kwh - 1 AS e,
           CASE WHEN n_known = n_months AND earlier > 0 THEN recent / earlier - 1 END AS d,
           if(shape = 'persistent_drift', 'load_growth', 'likely_equipment_fault') AS by_shape,
           CASE WHEN n_known < n_months THEN [by_shape, 'low']
                WHEN recent < 50 * n_months AND earlier < 50 * n_months THEN [by_shape, 'high']
                WHEN d <= 0.10 THEN [by_shape, 'high']
                WHEN d IS NULL OR d > 2 * e THEN ['weather_driven', 'medium']
                WHEN d >= e / 2 THEN ['weather_driven', 'high']
                ELSE [by_shape, 'medium'] END AS verdict
    FROM episodes
)
SELECT facility_id, fuel, shape, first_month, last_month, excess_kwh, e AS energy_change,
       d AS weather_change, verdict[1] AS diagnosis,
       if(shape = 'open_spike', 'low', verdict[2]) AS confidence
FROM judged
