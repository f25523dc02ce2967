-- Weekly backtests of the linear daily forecast: mean absolute percentage error per origin.
WITH l AS (SELECT *, CAST(timezone('UTC', ChargePeriodStart) AS DATE) AS day, CAST(date_trunc('month', timezone('UTC', ChargePeriodStart)) AS DATE) AS month FROM gross_ledger), u AS (SELECT * FROM l WHERE ChargeCategory = 'usage'),
y AS (SELECT day, CAST(ROUND(SUM(EffectiveCost), 2) AS DOUBLE) AS y FROM u GROUP BY 1),
o AS (SELECT CAST($AS_OF - CAST(7 * w AS INTEGER) AS DATE) AS o FROM range(1, 9) r(w)),
fit AS (SELECT o.o, AVG(y.y) AS ybar,
               SUM(CAST(y.day - (o.o - 90) AS DOUBLE) * y.y) / NULLIF(SUM(CAST(y.day - (o.o - 90) AS DOUBLE) ^ 2), 0) AS g
        FROM o LEFT JOIN y ON y.day >= o.o - 90 AND y.day < o.o GROUP BY 1),
cmp AS (SELECT fit.o, y.y, fit.ybar + fit.g * CAST(y.day - fit.o AS DOUBLE) AS p
        FROM fit JOIN y ON y.day >= fit.o AND y.day < fit.o + 7 WHERE y.y > 0)
SELECT fit.o AS origin_date, COUNT(cmp.y) AS days_compared,
       CAST(ROUND(CAST(CAST(AVG(abs(cmp.p - cmp.y) / cmp.y) * 100 AS VARCHAR) AS DECIMAL(38,20)), 4) AS DOUBLE) AS mape
FROM fit LEFT JOIN cmp ON cmp.o = fit.o GROUP BY 1 ORDER BY 1 DESC
