-- Service-days of the last week whose usage cost rises well above the 30-day norm.
WITH l AS (SELECT *, CAST(timezone('UTC', ChargePeriodStart) AS DATE) AS day, CAST(date_trunc('month', timezone('UTC', ChargePeriodStart)) AS DATE) AS month FROM gross_ledger), u AS (SELECT * FROM l WHERE ChargeCategory = 'usage'),
d AS (SELECT day, ServiceName, ROUND(SUM(EffectiveCost), 2) AS dc FROM u WHERE day >= $AS_OF - 30 GROUP BY 1, 2),
z AS (SELECT *, AVG(dc) OVER (PARTITION BY ServiceName) AS m, STDDEV_SAMP(dc) OVER (PARTITION BY ServiceName) AS s FROM d),
f AS (SELECT *, (CAST(dc AS DOUBLE) - m) / NULLIF(s, 0) AS zz FROM z)
SELECT day AS usage_date, ServiceName, CAST(dc AS DOUBLE) AS daily_cost, ROUND(m, 2) AS avg_daily_cost,
       ROUND(zz, 2) AS z_score, CASE WHEN zz > 2 THEN 'High Anomaly' ELSE 'Moderate Anomaly' END AS anomaly_severity
FROM f WHERE day >= $AS_OF - 7 AND zz > 1.5 ORDER BY zz DESC
