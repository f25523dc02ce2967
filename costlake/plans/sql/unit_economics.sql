-- Cost per consumed unit by service and unit over 30 days.
WITH l AS (SELECT *, CAST(timezone('UTC', ChargePeriodStart) AS DATE) AS day, CAST(date_trunc('month', timezone('UTC', ChargePeriodStart)) AS DATE) AS month FROM gross_ledger), u AS (SELECT * FROM l WHERE ChargeCategory = 'usage')
SELECT ServiceName, ConsumedUnit, COUNT(DISTINCT ResourceId) AS unique_resources,
       CAST(ROUND(SUM(ConsumedQuantity), 2) AS DOUBLE) AS total_quantity_consumed, (CAST(sign(SUM(CAST(ConsumedQuantity * 1000000000 AS HUGEINT))) * ((abs(SUM(CAST(ConsumedQuantity * 1000000000 AS HUGEINT))) * 10000 * 2 + NULLIF(CAST(COUNT(ConsumedQuantity) AS HUGEINT), 0) * 1000000000) // (2 * NULLIF(CAST(COUNT(ConsumedQuantity) AS HUGEINT), 0) * 1000000000)) AS DOUBLE) / 10000) AS avg_quantity_per_charge,
       CAST(ROUND(SUM(EffectiveCost), 2) AS DOUBLE) AS total_cost,
       ROUND(CAST(SUM(EffectiveCost) AS DOUBLE) / NULLIF(CAST(SUM(ConsumedQuantity) AS DOUBLE), 0), 6) AS cost_per_unit
FROM u WHERE ConsumedQuantity IS NOT NULL AND ConsumedUnit IS NOT NULL AND day >= $AS_OF - 30
GROUP BY 1, 2 ORDER BY SUM(EffectiveCost) DESC
