-- uses: emissions_by_period, tonnage_days
WITH standing AS (
    FROM report_signoffs
    QUALIFY row_number() OVER (
        PARTITION BY facility_id, period_start, period_end ORDER BY decided_at DESC, signoff_id DESC
    ) = 1
),
calendar AS (
    SELECT facility_id, period_start AS quarter_start, scope1_tco2e, scope2_tco2e, total_tco2e,
           unnest(range(period_start, period_start + INTERVAL 3 MONTH, INTERVAL 1 DAY))::DATE AS day
    FROM emissions_by_period WHERE grain = 'quarter'
),
days AS (
    SELECT c.*, make_timestamp(max(epoch_us(decided_at))) AS signed_at
    FROM calendar c
    LEFT JOIN (FROM standing WHERE decision = 'approved') s
      ON s.facility_id = c.facility_id AND day BETWEEN period_start AND period_end
    GROUP BY ALL
)
SELECT facility_id, quarter_start, scope1_tco2e, scope2_tco2e, total_tco2e,
       count(signed_at)::INT AS signed_days,
       round(coalesce(sum(tonnes) FILTER (signed_at IS NOT NULL), 0), 3) AS signed_tco2e,
       if(count(signed_at) = count(*), 'FINAL', 'DRAFT') AS status, max(signed_at) AS last_signed_at
FROM days LEFT JOIN tonnage_days USING (facility_id, day)
GROUP BY ALL
