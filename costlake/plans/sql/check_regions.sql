-- The ten regions with the most cost over the last week.
WITH l AS (SELECT *, CAST(timezone('UTC', ChargePeriodStart) AS DATE) AS day, CAST(date_trunc('month', timezone('UTC', ChargePeriodStart)) AS DATE) AS month FROM gross_ledger)
SELECT RegionId, RegionName, COUNT(*) AS row_count, CAST(ROUND(SUM(EffectiveCost), 2) AS DOUBLE) AS total_cost,
       COUNT(DISTINCT ServiceName) AS distinct_services
FROM l WHERE RegionId IS NOT NULL AND day >= $AS_OF - 7 GROUP BY 1, 2
ORDER BY SUM(EffectiveCost) DESC NULLS LAST, RegionId ASC NULLS FIRST, RegionName ASC NULLS FIRST LIMIT 10
