-- Daily usage cost over 90 days with a seven-row moving average.
WITH l AS (SELECT *, CAST(timezone('UTC', ChargePeriodStart) AS DATE) AS day, CAST(date_trunc('month', timezone('UTC', ChargePeriodStart)) AS DATE) AS month FROM gross_ledger), u AS (SELECT * FROM l WHERE ChargeCategory = 'usage'),
g AS (SELECT day AS usage_date, ROUND(SUM(EffectiveCost), 2) AS dc, COUNT(DISTINCT ServiceName) AS s, COUNT(*) AS n
      FROM u WHERE day >= $AS_OF - 90 GROUP BY 1)
SELECT usage_date, CAST(dc AS DOUBLE) AS daily_cost,
       CAST(ROUND(AVG(dc) OVER (ORDER BY usage_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW), 2) AS DOUBLE) AS seven_day_avg,
       s AS services_used, n AS number_of_charges
FROM g ORDER BY usage_date DESC
