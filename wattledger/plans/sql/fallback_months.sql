-- Each site's span of readings with tonnes, and the latest full month within it.
-- uses: tonnage_days
WITH spans AS (
    SELECT facility_id, min(first_ts) AS first_ts, max(end_ts) AS end_ts
    FROM tonnage_days GROUP BY ALL
),
months AS (SELECT facility_id, month, sum(tonnes) AS tonnes FROM tonnage_days GROUP BY ALL)
SELECT s.*, max(month) AS full_month, round(arg_max(tonnes, month), 3) AS full_month_tco2e
FROM spans s
LEFT JOIN months m
  ON m.facility_id = s.facility_id AND month >= first_ts AND month + INTERVAL 1 MONTH <= end_ts
GROUP BY ALL
