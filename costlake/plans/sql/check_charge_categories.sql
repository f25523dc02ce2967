-- Rows and cost per charge category over the last week.
WITH l AS (SELECT *, CAST(timezone('UTC', ChargePeriodStart) AS DATE) AS day, CAST(date_trunc('month', timezone('UTC', ChargePeriodStart)) AS DATE) AS month FROM gross_ledger)
SELECT ChargeCategory, COUNT(*) AS row_count, CAST(ROUND(SUM(EffectiveCost), 2) AS DOUBLE) AS total_cost,
       (CAST(sign(SUM(CAST(EffectiveCost * 1000000000 AS HUGEINT))) * ((abs(SUM(CAST(EffectiveCost * 1000000000 AS HUGEINT))) * 10000 * 2 + NULLIF(CAST(COUNT(EffectiveCost) AS HUGEINT), 0) * 1000000000) // (2 * NULLIF(CAST(COUNT(EffectiveCost) AS HUGEINT), 0) * 1000000000)) AS DOUBLE) / 10000) AS avg_cost, COUNT(DISTINCT ServiceName) AS distinct_services
FROM l WHERE day >= $AS_OF - 7 GROUP BY 1 ORDER BY total_cost DESC
