-- uses: fuel_readings, winning_factors
SELECT facility_id, year(reading_ts)::INT AS year, fuel, sum(r.kwh) AS kwh,
       sum(r.kwh * in_use.kgco2e_per_kwh) / 1000 AS reported_tco2e,
       sum(r.kwh * dated.kgco2e_per_kwh) / 1000 AS restated_tco2e,
       count(*) - count(dated.kgco2e_per_kwh) AS n_uncovered
FROM (SELECT *, reading_ts::DATE AS day FROM fuel_readings) r
JOIN facilities USING (facility_id)
LEFT JOIN emission_factors in_use USING (grid_region, fuel)
LEFT JOIN winning_factors dated USING (facility_id, day, fuel)
GROUP BY ALL
