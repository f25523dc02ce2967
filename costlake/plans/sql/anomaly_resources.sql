-- The resources behind each flagged cost anomaly, with their share of the service-day.
WITH l AS (SELECT *, CAST(timezone('UTC', ChargePeriodStart) AS DATE) AS day, CAST(date_trunc('month', timezone('UTC', ChargePeriodStart)) AS DATE) AS month FROM gross_ledger), u AS (SELECT * FROM l WHERE ChargeCategory = 'usage'),
d AS (SELECT day, ServiceName, ROUND(SUM(EffectiveCost), 2) AS dc FROM u WHERE day >= $AS_OF - 30 GROUP BY 1, 2),
z AS (SELECT *, AVG(dc) OVER (PARTITION BY ServiceName) AS m, STDDEV_SAMP(dc) OVER (PARTITION BY ServiceName) AS s FROM d),
flag AS (SELECT day, ServiceName FROM z WHERE day >= $AS_OF - 7 AND (CAST(dc AS DOUBLE) - m) / NULLIF(s, 0) > 1.5),
res AS (SELECT u.day, u.ServiceName, u.ResourceId, SUM(u.EffectiveCost) AS e, COUNT(*) AS n
        FROM u JOIN flag f ON u.day = f.day AND u.ServiceName = f.ServiceName GROUP BY 1, 2, 3)
SELECT day AS usage_date, ServiceName, ResourceId, CAST(ROUND(e, 2) AS DOUBLE) AS resource_cost, n AS charge_count,
       ROUND(100.0 * CAST(e AS DOUBLE) / NULLIF(CAST(SUM(e) OVER (PARTITION BY day, ServiceName) AS DOUBLE), 0), 2)
         AS share_of_day_pct
FROM res ORDER BY 1 DESC, 2, resource_cost DESC
