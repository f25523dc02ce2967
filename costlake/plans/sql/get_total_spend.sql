-- Monthly billed and effective usage spend and savings per currency over the last 90 days.
WITH l AS (SELECT *, CAST(timezone('UTC', ChargePeriodStart) AS DATE) AS day, CAST(date_trunc('month', timezone('UTC', ChargePeriodStart)) AS DATE) AS month FROM gross_ledger), u AS (SELECT * FROM l WHERE ChargeCategory = 'usage')
SELECT month AS billing_month, BillingCurrency AS currency,
       CAST(ROUND(SUM(BilledCost), 2) AS DOUBLE) AS total_billed_cost, CAST(ROUND(SUM(EffectiveCost), 2) AS DOUBLE) AS total_effective_cost,
       CAST(ROUND(SUM(BilledCost) - SUM(EffectiveCost), 2) AS DOUBLE) AS total_savings, COUNT(DISTINCT SubAccountId) AS number_of_accounts
FROM u WHERE day >= $AS_OF - 90 GROUP BY 1, 2 ORDER BY 1 DESC
