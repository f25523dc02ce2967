-- Actual monthly cost per service against the forecast of a month earlier.
-- The daily mean is exact to 13 places, from whole nano-units.
WITH u AS (SELECT *, CAST(timezone('UTC', ChargePeriodStart) AS DATE) AS day, timezone('UTC', x_ExportTime) AS exported FROM gross_ledger WHERE ChargeCategory = 'usage'),
o AS (SELECT CAST($AS_OF - to_months(CAST(k AS INTEGER)) AS DATE) AS o FROM range(1, 13) t(k)),
t AS (SELECT o, CAST(date_trunc('month', o) + INTERVAL 1 MONTH AS DATE) AS m FROM o),
n AS (SELECT o, m, least(CAST(m + INTERVAL 1 MONTH AS DATE), $AS_OF) - m AS n FROM t),
d AS (SELECT m, n, ServiceName, day, SUM(EffectiveCost) AS c FROM u JOIN n ON day >= o - 60 AND day < o AND exported < o GROUP BY ALL),
f AS (SELECT m, n, ServiceName, CAST((20000 * SUM(CAST(c * 1000000000 AS HUGEINT)) + COUNT(c)) // (2 * COUNT(c)) || 'e-13' AS DOUBLE) AS a, STDDEV_SAMP(CAST(c AS DOUBLE)) AS sd FROM d GROUP BY ALL HAVING a > 1),
g AS (SELECT m, ServiceName, coalesce(CAST(SUM(EffectiveCost) AS DOUBLE), 0) AS actual
      FROM u JOIN n ON date_trunc('month', day) = m WHERE day < $AS_OF GROUP BY ALL),
j AS (SELECT coalesce(f.m, g.m) AS m, coalesce(f.ServiceName, g.ServiceName) AS ServiceName, a * n AS cost, (a - sd) * n AS low, (a + sd) * n AS high,
             coalesce(actual, 0) AS actual
      FROM f FULL JOIN g ON f.m = g.m AND f.ServiceName IS NOT DISTINCT FROM g.ServiceName)
SELECT m AS forecast_month, ServiceName, CAST(ROUND(CAST(CAST(cost AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS forecasted_cost, CAST(ROUND(CAST(CAST(low AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS low_estimate, CAST(ROUND(CAST(CAST(high AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS high_estimate,
       CAST(ROUND(CAST(CAST(actual AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS actual_cost, CAST(ROUND(CAST(CAST(actual - cost AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS difference, CAST(ROUND(CAST(CAST(100 * ABS(actual - cost) / NULLIF(ABS(actual), 0) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS error_pct,
       low <= actual AND actual <= high AS within_band
FROM j ORDER BY forecast_month DESC, actual_cost DESC, ServiceName NULLS FIRST
