-- The 30 costliest SKUs over 30 days.
WITH l AS (SELECT *, CAST(timezone('UTC', ChargePeriodStart) AS DATE) AS day, CAST(date_trunc('month', timezone('UTC', ChargePeriodStart)) AS DATE) AS month FROM gross_ledger), u AS (SELECT * FROM l WHERE ChargeCategory = 'usage')
SELECT ServiceName, ChargeDescription, SkuId, PricingCategory, ConsumedUnit, COUNT(*) AS usage_count,
       CAST(ROUND(SUM(ConsumedQuantity), 2) AS DOUBLE) AS total_quantity, (CAST(sign(SUM(CAST(ContractedUnitPrice * 1000000000 AS HUGEINT))) * ((abs(SUM(CAST(ContractedUnitPrice * 1000000000 AS HUGEINT))) * 1000000 * 2 + NULLIF(CAST(COUNT(ContractedUnitPrice) AS HUGEINT), 0) * 1000000000) // (2 * NULLIF(CAST(COUNT(ContractedUnitPrice) AS HUGEINT), 0) * 1000000000)) AS DOUBLE) / 1000000) AS avg_unit_price,
       CAST(ROUND(SUM(EffectiveCost), 2) AS DOUBLE) AS total_cost
FROM u WHERE SkuId IS NOT NULL AND day >= $AS_OF - 30
GROUP BY 1, 2, 3, 4, 5
ORDER BY SUM(EffectiveCost) DESC NULLS LAST, SkuId ASC NULLS FIRST, ServiceName ASC NULLS FIRST,
         ChargeDescription ASC NULLS FIRST, PricingCategory ASC NULLS FIRST, ConsumedUnit ASC NULLS FIRST
LIMIT 30
