-- Usage rows per pricing category over the last week, savings as effective minus billed.
WITH l AS (SELECT *, CAST(timezone('UTC', ChargePeriodStart) AS DATE) AS day, CAST(date_trunc('month', timezone('UTC', ChargePeriodStart)) AS DATE) AS month FROM gross_ledger)
SELECT PricingCategory, COUNT(*) AS row_count, CAST(ROUND(SUM(EffectiveCost), 2) AS DOUBLE) AS total_cost,
       CAST(ROUND(SUM(BilledCost), 2) AS DOUBLE) AS billed_cost, CAST(ROUND(SUM(EffectiveCost) - SUM(BilledCost), 2) AS DOUBLE) AS savings
FROM l WHERE ChargeCategory = 'usage' AND day >= $AS_OF - 7 GROUP BY 1 ORDER BY total_cost DESC
