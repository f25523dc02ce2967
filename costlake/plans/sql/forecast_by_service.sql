-- A 30-day usage cost forecast per service with a one-standard-deviation band, from 60 days.
WITH l AS (SELECT *, CAST(timezone('UTC', ChargePeriodStart) AS DATE) AS day, CAST(date_trunc('month', timezone('UTC', ChargePeriodStart)) AS DATE) AS month FROM gross_ledger), u AS (SELECT * FROM l WHERE ChargeCategory = 'usage'),
d AS (SELECT ServiceName, day, SUM(EffectiveCost) AS c FROM u WHERE day >= $AS_OF - 60 AND day < $AS_OF GROUP BY 1, 2),
s AS (SELECT ServiceName, AVG(CAST(c AS DOUBLE)) AS m, STDDEV_SAMP(CAST(c AS DOUBLE)) AS sd FROM d GROUP BY 1)
SELECT ServiceName, CAST(ROUND(CAST(CAST(m AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS avg_daily_cost, CAST(ROUND(CAST(CAST(30 * m AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS forecasted_monthly_cost,
       CAST(ROUND(CAST(CAST(30 * (m - sd) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS low_estimate, CAST(ROUND(CAST(CAST(30 * (m + sd) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS high_estimate
FROM s WHERE m > 1 ORDER BY forecasted_monthly_cost DESC
