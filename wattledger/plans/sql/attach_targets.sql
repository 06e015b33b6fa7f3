-- uses: emissions_by_period
SELECT facility_id, year(period_start)::INT AS year, total_tco2e, t.* EXCLUDE (scope, facility_id)
FROM emissions_by_period JOIN targets t USING (facility_id)
WHERE grain = 'year' AND scope = 'facility'
