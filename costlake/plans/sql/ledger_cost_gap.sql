-- Daily ledger totals of billed, effective and contracted cost over the last week.
WITH l AS (SELECT *, CAST(timezone('UTC', ChargePeriodStart) AS DATE) AS day, CAST(date_trunc('month', timezone('UTC', ChargePeriodStart)) AS DATE) AS month FROM gross_ledger)
SELECT day AS usage_date, COUNT(*) AS row_count, CAST(ROUND(SUM(BilledCost), 4) AS DOUBLE) AS ledger_billed_cost,
       CAST(ROUND(SUM(EffectiveCost), 4) AS DOUBLE) AS ledger_effective_cost, CAST(ROUND(SUM(ContractedCost), 4) AS DOUBLE) AS ledger_contracted_cost,
       CAST(ROUND(SUM(BilledCost) - SUM(EffectiveCost), 4) AS DOUBLE) AS billed_vs_effective_diff
FROM l WHERE day >= $AS_OF - 7 GROUP BY 1 ORDER BY 1 DESC
