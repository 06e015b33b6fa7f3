-- uses: yoy_energy
WITH months AS (
    SELECT facility_id, fuel, month, kwh, ratio,
           avg(kwh) OVER (
               PARTITION BY facility_id, fuel ORDER BY year(month) * 12 + month(month)
               RANGE BETWEEN 2 PRECEDING AND 2 FOLLOWING EXCLUDE CURRENT ROW
           ) AS neighbour_kwh
    FROM yoy_energy
)
SELECT *, coalesce(ratio >= 1.3, false) AS above_last_year,
       coalesce(neighbour_kwh > 0 AND kwh >= 1.3 * neighbour_kwh, false) AS neighbour_break,
       above_last_year OR (neighbour_break AND coalesce(ratio > 1.1, false)) AS is_spike
FROM months
