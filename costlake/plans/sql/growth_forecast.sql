-- Compound monthly growth per service and the next three and twelve months of cost.
WITH l AS (SELECT *, CAST(timezone('UTC', ChargePeriodStart) AS DATE) AS day, CAST(date_trunc('month', timezone('UTC', ChargePeriodStart)) AS DATE) AS month FROM gross_ledger), u AS (SELECT * FROM l WHERE ChargeCategory = 'usage'),
mc AS (SELECT ServiceName, month, CAST(ROUND(SUM(EffectiveCost), 2) AS DOUBLE) AS c FROM u
       WHERE day >= CAST($AS_OF - INTERVAL 12 MONTH AS DATE) GROUP BY 1, 2),
s AS (SELECT ServiceName, arg_min(c, month) AS first, arg_max(c, month) AS last, COUNT(*) AS n FROM mc GROUP BY 1),
r AS (SELECT *, CASE WHEN first <> 0 AND last / first >= 0
                     THEN CAST(ROUND(CAST(CAST(pow(last / first, 1.0 / (n - 1)) - 1 AS VARCHAR) AS DECIMAL(38,20)), 4) AS DOUBLE) END AS c
      FROM s WHERE n >= 3 AND last > 10)
SELECT ServiceName, CAST(ROUND(CAST(CAST(last AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS current_monthly_cost, CAST(ROUND(CAST(CAST(100 * c AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS monthly_growth_pct,
       CAST(ROUND(CAST(CAST(last * pow(1 + c, 1) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS forecast_month_1, CAST(ROUND(CAST(CAST(last * pow(1 + c, 2) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS forecast_month_2,
       CAST(ROUND(CAST(CAST(last * pow(1 + c, 3) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS forecast_month_3,
       CAST(ROUND(CAST(CAST(last * (pow(1 + c, 12) - 1) / NULLIF(c, 0) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS forecast_next_12_months, n AS months_of_data
FROM r ORDER BY monthly_growth_pct DESC
