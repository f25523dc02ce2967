-- Unit cost of one service across named regions over 30 days, for groups above 10 in cost.
WITH l AS (SELECT *, CAST(timezone('UTC', ChargePeriodStart) AS DATE) AS day, CAST(date_trunc('month', timezone('UTC', ChargePeriodStart)) AS DATE) AS month FROM gross_ledger), u AS (SELECT * FROM l WHERE ChargeCategory = 'usage')
SELECT ServiceName, RegionName, ConsumedUnit, CAST(ROUND(SUM(ConsumedQuantity), 2) AS DOUBLE) AS total_usage,
       CAST(ROUND(SUM(EffectiveCost), 2) AS DOUBLE) AS total_cost,
       ROUND(CAST(SUM(EffectiveCost) AS DOUBLE) / NULLIF(CAST(SUM(ConsumedQuantity) AS DOUBLE), 0), 6) AS cost_per_unit
FROM u WHERE ServiceName = 'Compute Fabric' AND RegionName IS NOT NULL AND ConsumedQuantity > 0 AND day >= $AS_OF - 30
GROUP BY 1, 2, 3 HAVING SUM(EffectiveCost) > 10 ORDER BY cost_per_unit
