-- The ten services with the most usage cost over the last week.
WITH l AS (SELECT *, CAST(timezone('UTC', ChargePeriodStart) AS DATE) AS day, CAST(date_trunc('month', timezone('UTC', ChargePeriodStart)) AS DATE) AS month FROM gross_ledger)
SELECT ServiceName, COUNT(*) AS row_count, CAST(ROUND(SUM(EffectiveCost), 2) AS DOUBLE) AS total_cost,
       CAST(ROUND(SUM(BilledCost), 2) AS DOUBLE) AS billed_cost, COUNT(DISTINCT RegionId) AS regions_used,
       COUNT(DISTINCT day) AS days_with_usage
FROM l WHERE ChargeCategory = 'usage' AND day >= $AS_OF - 7 GROUP BY 1
ORDER BY SUM(EffectiveCost) DESC NULLS LAST, ServiceName ASC NULLS FIRST LIMIT 10
