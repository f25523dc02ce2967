-- Weekday and weekend usage cost per service over 90 days.
WITH l AS (SELECT *, CAST(timezone('UTC', ChargePeriodStart) AS DATE) AS day, CAST(date_trunc('month', timezone('UTC', ChargePeriodStart)) AS DATE) AS month FROM gross_ledger), u AS (SELECT * FROM l WHERE ChargeCategory = 'usage')
SELECT ServiceName, CASE WHEN isodow(day) IN (6, 7) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       COUNT(*) AS number_of_charges, CAST(ROUND(SUM(EffectiveCost), 2) AS DOUBLE) AS total_cost,
       (CAST(sign(SUM(CAST(EffectiveCost * 1000000000 AS HUGEINT))) * ((abs(SUM(CAST(EffectiveCost * 1000000000 AS HUGEINT))) * 10000 * 2 + NULLIF(CAST(COUNT(EffectiveCost) AS HUGEINT), 0) * 1000000000) // (2 * NULLIF(CAST(COUNT(EffectiveCost) AS HUGEINT), 0) * 1000000000)) AS DOUBLE) / 10000) AS avg_cost_per_charge, CAST(ROUND(SUM(ConsumedQuantity), 2) AS DOUBLE) AS total_quantity
FROM u WHERE day >= $AS_OF - 90 GROUP BY 1, 2 ORDER BY 1, total_cost DESC
