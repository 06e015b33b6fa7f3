-- uses: hourly_loads
WITH loads AS (
    SELECT *, avg(kwh) OVER (PARTITION BY facility_id, year(reading_ts)) AS yearly_mean
    FROM hourly_loads
)
SELECT facility_id, year(reading_ts)::INT AS year, isodow(reading_ts)::INT AS weekday,
       hour(reading_ts)::INT AS hour_of_day, count(*) AS n_hours, avg(kwh) AS mean_kwh,
       median(kwh) AS median_kwh, max(kwh) AS max_kwh,
       avg(kwh) / max(yearly_mean) FILTER (yearly_mean > 0) AS relative_load
FROM loads
GROUP BY ALL
