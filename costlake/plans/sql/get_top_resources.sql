-- Preset: The 50 costliest resources over 30 days.
WITH l AS (SELECT *, CAST(timezone('UTC', ChargePeriodStart) AS DATE) AS day, CAST(date_trunc('month', timezone('UTC', ChargePeriodStart)) AS DATE) AS month FROM gross_ledger), u AS (SELECT * FROM l WHERE ChargeCategory = 'usage')
SELECT ResourceType, ResourceId, ResourceName, ServiceName, RegionName,
       CAST(ROUND(SUM(EffectiveCost), 2) AS DOUBLE) AS total_cost, (CAST(sign(SUM(CAST(EffectiveCost * 1000000000 AS HUGEINT))) * ((abs(SUM(CAST(EffectiveCost * 1000000000 AS HUGEINT))) * 10000 * 2 + NULLIF(CAST(COUNT(EffectiveCost) AS HUGEINT), 0) * 1000000000) // (2 * NULLIF(CAST(COUNT(EffectiveCost) AS HUGEINT), 0) * 1000000000)) AS DOUBLE) / 10000) AS avg_daily_cost,
       COUNT(DISTINCT day) AS days_active
FROM u WHERE ResourceId IS NOT NULL AND day >= $AS_OF - 30
GROUP BY 1, 2, 3, 4, 5
ORDER BY SUM(EffectiveCost) DESC NULLS LAST, ResourceId ASC NULLS FIRST, ResourceType ASC NULLS FIRST,
         ResourceName ASC NULLS FIRST, ServiceName ASC NULLS FIRST, RegionName ASC NULLS FIRST
LIMIT 50
