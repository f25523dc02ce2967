-- Daily usage cost projected 91 days ahead from a 90-day trend, summed by month.
WITH l AS (SELECT *, CAST(timezone('UTC', ChargePeriodStart) AS DATE) AS day, CAST(date_trunc('month', timezone('UTC', ChargePeriodStart)) AS DATE) AS month FROM gross_ledger), u AS (SELECT * FROM l WHERE ChargeCategory = 'usage'),
y AS (SELECT day, CAST(ROUND(SUM(EffectiveCost), 2) AS DOUBLE) AS y, CAST(day - ($AS_OF - 90) AS DOUBLE) AS x
      FROM u WHERE day >= $AS_OF - 90 AND day < $AS_OF GROUP BY 1),
t AS (SELECT AVG(y) AS ybar, SUM(x * y) / NULLIF(SUM(x * x), 0) AS g FROM y),
f AS (SELECT CAST($AS_OF + CAST(k AS INTEGER) AS DATE) AS d, t.ybar + t.g * k AS c FROM t, range(0, 91) r(k))
SELECT CAST(date_trunc('month', d) AS DATE) AS forecast_month, CAST(ROUND(CAST(CAST(SUM(c) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS forecasted_cost,
       COUNT(*) AS days_in_month
FROM f GROUP BY 1 ORDER BY 1
