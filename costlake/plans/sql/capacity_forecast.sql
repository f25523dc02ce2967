-- Consumed quantity and its cost 30 and 90 days ahead per service, resource type and unit.
-- The mean quantity is exact to 6 places, from whole hundredths.
WITH l AS (SELECT *, CAST(timezone('UTC', ChargePeriodStart) AS DATE) AS day, CAST(date_trunc('month', timezone('UTC', ChargePeriodStart)) AS DATE) AS month FROM gross_ledger), u AS (SELECT * FROM l WHERE ChargeCategory = 'usage'),
d AS (SELECT ServiceName, ResourceType, ConsumedUnit, day,
             ROUND(SUM(ConsumedQuantity), 2) AS q,
             ROUND(CAST(SUM(EffectiveCost) AS DOUBLE) / NULLIF(CAST(SUM(ConsumedQuantity) AS DOUBLE), 0), 6) AS u,
             CAST(day - DATE '1970-01-01' AS DOUBLE) AS x
      FROM u WHERE day >= $AS_OF - 60 AND day < $AS_OF AND ConsumedQuantity > 0 AND ResourceType IS NOT NULL
      GROUP BY 1, 2, 3, 4),
g AS (SELECT ServiceName, ResourceType, ConsumedUnit, CAST((20000 * SUM(CAST(q * 100 AS HUGEINT)) + COUNT(*)) // (2 * COUNT(*)) || 'e-6' AS DOUBLE) AS qm, AVG(u) AS pm,
             CASE WHEN MIN(q) <> MAX(q) THEN regr_slope(CAST(q AS DOUBLE), x) END AS g, COUNT(*) AS n
      FROM d GROUP BY 1, 2, 3)
SELECT ServiceName, ResourceType, ConsumedUnit, CAST(ROUND(CAST(CAST(qm AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS current_avg_daily_quantity,
       CAST(ROUND(CAST(CAST(g AS VARCHAR) AS DECIMAL(38,20)), 4) AS DOUBLE) AS daily_quantity_growth, CAST(ROUND(CAST(CAST(pm AS VARCHAR) AS DECIMAL(38,20)), 6) AS DOUBLE) AS cost_per_unit,
       CAST(ROUND(CAST(CAST((qm + g * 30) * 30 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS forecast_next_30d_quantity, CAST(ROUND(CAST(CAST((qm + g * 30) * 30 * pm AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS forecast_next_30d_cost,
       CAST(ROUND(CAST(CAST((qm + g * 90) * 90 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS forecast_next_90d_quantity, CAST(ROUND(CAST(CAST((qm + g * 90) * 90 * pm AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS forecast_next_90d_cost
FROM g WHERE n >= 30 AND qm * pm > 1 ORDER BY forecast_next_30d_cost DESC
