-- Next calendar month's usage cost from the linear trend of the last 90 days.
WITH l AS (SELECT *, CAST(timezone('UTC', ChargePeriodStart) AS DATE) AS day, CAST(date_trunc('month', timezone('UTC', ChargePeriodStart)) AS DATE) AS month FROM gross_ledger), u AS (SELECT * FROM l WHERE ChargeCategory = 'usage'),
y AS (SELECT day, CAST(ROUND(SUM(EffectiveCost), 2) AS DOUBLE) AS y, CAST(day - ($AS_OF - 90) AS DOUBLE) AS x
      FROM u WHERE day >= $AS_OF - 90 AND day < $AS_OF GROUP BY 1),
t AS (SELECT AVG(y) AS ybar, SUM(x * y) / NULLIF(SUM(x * x), 0) AS g FROM y),
n AS (SELECT CAST(date_trunc('month', $AS_OF) + INTERVAL 1 MONTH AS DATE) AS nm),
f AS (SELECT SUM(t.ybar + t.g * CAST(CAST(d AS DATE) - $AS_OF AS DOUBLE)) AS c
      FROM t, n, generate_series(CAST(n.nm AS TIMESTAMP), CAST(last_day(n.nm) AS TIMESTAMP), INTERVAL 1 DAY) s(d))
SELECT n.nm AS forecast_month, CAST(ROUND(CAST(CAST(f.c AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS forecasted_cost, CAST(ROUND(CAST(CAST(t.ybar AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS avg_daily_cost_base,
       CAST(ROUND(CAST(CAST(t.g AS VARCHAR) AS DECIMAL(38,20)), 4) AS DOUBLE) AS daily_growth_rate
FROM n, f, t
