-- Usage cost by UTC hour of day and service over 30 days.
WITH l AS (SELECT *, CAST(timezone('UTC', ChargePeriodStart) AS DATE) AS day, CAST(date_trunc('month', timezone('UTC', ChargePeriodStart)) AS DATE) AS month FROM gross_ledger), u AS (SELECT * FROM l WHERE ChargeCategory = 'usage')
SELECT CAST(hour(timezone('UTC', ChargePeriodStart)) AS INTEGER) AS hour_of_day, ServiceName,
       COUNT(*) AS number_of_charges, CAST(ROUND(SUM(EffectiveCost), 2) AS DOUBLE) AS total_cost, (CAST(sign(SUM(CAST(EffectiveCost * 1000000000 AS HUGEINT))) * ((abs(SUM(CAST(EffectiveCost * 1000000000 AS HUGEINT))) * 10000 * 2 + NULLIF(CAST(COUNT(EffectiveCost) AS HUGEINT), 0) * 1000000000) // (2 * NULLIF(CAST(COUNT(EffectiveCost) AS HUGEINT), 0) * 1000000000)) AS DOUBLE) / 10000) AS avg_cost
FROM u WHERE day >= $AS_OF - 30 GROUP BY 1, 2 ORDER BY 1, total_cost DESC
