-- Monthly cost per service over the last 90 days.
WITH l AS (SELECT *, CAST(timezone('UTC', ChargePeriodStart) AS DATE) AS day, CAST(date_trunc('month', timezone('UTC', ChargePeriodStart)) AS DATE) AS month FROM gross_ledger)
SELECT ServiceName, month, CAST(ROUND(SUM(EffectiveCost), 2) AS DOUBLE) AS monthly_cost
FROM l WHERE day >= $AS_OF - 90 GROUP BY 1, 2 ORDER BY month DESC, monthly_cost DESC
