-- Daily usage cost over 30 days with a moving average of the unrounded daily sums.
-- The average is rounded exactly, in nano-units.
WITH l AS (SELECT *, CAST(timezone('UTC', ChargePeriodStart) AS DATE) AS day, CAST(date_trunc('month', timezone('UTC', ChargePeriodStart)) AS DATE) AS month FROM gross_ledger), u AS (SELECT * FROM l WHERE ChargeCategory = 'usage'),
g AS (SELECT day AS usage_date, SUM(EffectiveCost) AS e, COUNT(DISTINCT ServiceName) AS s
      FROM u WHERE day >= $AS_OF - 30 GROUP BY 1),
w AS (SELECT *, SUM(CAST(e * 1000000000 AS HUGEINT)) OVER (ORDER BY usage_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS s7,
             CAST(COUNT(*) OVER (ORDER BY usage_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS HUGEINT) AS n7 FROM g)
SELECT usage_date, CAST(ROUND(e, 2) AS DOUBLE) AS daily_cost,
       CAST(sign(s7) * ((abs(s7) * 100 * 2 + n7 * 1000000000) // (2 * n7 * 1000000000)) AS DOUBLE) / 100 AS seven_day_avg,
       s AS services_used
FROM w ORDER BY 1 DESC
