-- Rows and unrounded effective cost per day over the last week.
WITH l AS (SELECT *, CAST(timezone('UTC', ChargePeriodStart) AS DATE) AS day, CAST(date_trunc('month', timezone('UTC', ChargePeriodStart)) AS DATE) AS month FROM gross_ledger)
SELECT day AS usage_date, COUNT(*) AS total_rows, CAST(SUM(EffectiveCost) AS DOUBLE) AS total_effective_cost
FROM l WHERE day >= $AS_OF - 7 GROUP BY 1 ORDER BY 1 DESC
