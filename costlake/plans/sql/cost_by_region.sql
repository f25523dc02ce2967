-- Usage cost, quantity and services per region over 30 days.
WITH l AS (SELECT *, CAST(timezone('UTC', ChargePeriodStart) AS DATE) AS day, CAST(date_trunc('month', timezone('UTC', ChargePeriodStart)) AS DATE) AS month FROM gross_ledger), u AS (SELECT * FROM l WHERE ChargeCategory = 'usage')
SELECT RegionId, RegionName, COUNT(DISTINCT ServiceName) AS services_used,
       CAST(ROUND(SUM(EffectiveCost), 2) AS DOUBLE) AS total_cost, (CAST(sign(SUM(CAST(EffectiveCost * 1000000000 AS HUGEINT))) * ((abs(SUM(CAST(EffectiveCost * 1000000000 AS HUGEINT))) * 10000 * 2 + NULLIF(CAST(COUNT(EffectiveCost) AS HUGEINT), 0) * 1000000000) // (2 * NULLIF(CAST(COUNT(EffectiveCost) AS HUGEINT), 0) * 1000000000)) AS DOUBLE) / 10000) AS avg_cost,
       CAST(ROUND(SUM(ConsumedQuantity), 2) AS DOUBLE) AS total_quantity_consumed
FROM u WHERE RegionId IS NOT NULL AND day >= $AS_OF - 30
GROUP BY 1, 2 ORDER BY SUM(EffectiveCost) DESC, 1
