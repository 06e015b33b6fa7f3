-- uses: city_fuel_months
SELECT facility_id, m.fuel, m.month, m.degree_hours, p.degree_hours AS prior_degree_hours,
       CASE WHEN p.degree_hours > 0 THEN m.degree_hours / p.degree_hours - 1 END AS weather_change,
       CASE WHEN m.degree_hours IS NULL OR p.degree_hours IS NULL THEN NULL
            WHEN m.degree_hours < 50 AND p.degree_hours < 50 THEN true
            ELSE coalesce(weather_change BETWEEN -0.10 AND 0.10, false) END AS is_flat
FROM facilities
JOIN city_fuel_months m USING (city)
LEFT JOIN city_fuel_months p
  ON p.city = m.city AND p.fuel = m.fuel AND p.month + INTERVAL 1 YEAR = m.month
