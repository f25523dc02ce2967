-- Monthly amortized cost series with change, averages and a next-month forecast.
-- The three-month average and its variance are rounded exactly, in hundredths.
WITH l AS (SELECT *, CAST(timezone('UTC', ChargePeriodStart) AS DATE) AS day, CAST(date_trunc('month', timezone('UTC', ChargePeriodStart)) AS DATE) AS month FROM gross_ledger),
s AS (SELECT month AS billing_month, ProviderName, coalesce(CAST(to_json(ServiceCategory) AS VARCHAR), 'null') AS service_category,
             ServiceName, ChargeCategory, CAST(ROUND(SUM(EffectiveCost), 2) * 100 AS HUGEINT) AS c100
      FROM l WHERE day >= CAST($AS_OF - INTERVAL 12 MONTH AS DATE) GROUP BY 1, 2, 3, 4, 5),
w AS (SELECT *, CAST(c100 AS DOUBLE) / 100 AS c, CAST(LAG(c100) OVER p AS DOUBLE) / 100 AS prev,
             SUM(c100) OVER (p ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s3,
             CAST(COUNT(*) OVER (p ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS HUGEINT) AS n3
      FROM s WINDOW p AS (PARTITION BY ProviderName, service_category, ServiceName, ChargeCategory ORDER BY billing_month)),
k AS (SELECT *, CAST(s3 AS DOUBLE) / n3 / 100 AS avg3, c100 * n3 - s3 AS v3,
             CAST(ROUND(CAST(CAST(c - prev AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS mom_change, CAST(ROUND(CAST(CAST(100 * (c - prev) / NULLIF(prev, 0) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS mom_change_pct
      FROM w WHERE prev IS NOT NULL),
mx AS (SELECT MAX(billing_month) AS m FROM k),
p AS (SELECT service_category, ServiceName, ChargeCategory, AVG(mom_change_pct) AS p FROM k, mx
      WHERE billing_month >= CAST(mx.m - INTERVAL 6 MONTH AS DATE) GROUP BY 1, 2, 3)
SELECT k.billing_month, k.ProviderName, k.service_category, k.ServiceName, k.ChargeCategory, k.c AS amortized_cost,
       k.prev AS prev_month_cost,
       CAST(sign(k.s3) * ((abs(k.s3) * 2 + k.n3) // (2 * k.n3)) AS DOUBLE) / 100 AS three_month_avg,
       k.mom_change, k.mom_change_pct,
       CAST(sign(k.v3) * ((abs(k.v3) * 2 + k.n3) // (2 * k.n3)) AS DOUBLE) / 100 AS variance_from_avg,
       CAST(ROUND(CAST(CAST(100 * (k.c - k.avg3) / NULLIF(k.avg3, 0) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS variance_from_avg_pct,
       CASE WHEN k.billing_month = mx.m THEN CAST(ROUND(CAST(CAST(k.c * (1 + p.p / 100) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) END AS forecast_next_month
FROM k CROSS JOIN mx LEFT JOIN p ON p.service_category = k.service_category AND p.ServiceName = k.ServiceName
     AND p.ChargeCategory = k.ChargeCategory
WHERE k.c > 10 ORDER BY 1 DESC, amortized_cost DESC
