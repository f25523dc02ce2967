-- Billing currencies of the last 30 days with cost and date range.
WITH l AS (SELECT *, CAST(timezone('UTC', ChargePeriodStart) AS DATE) AS day, CAST(date_trunc('month', timezone('UTC', ChargePeriodStart)) AS DATE) AS month FROM gross_ledger)
SELECT BillingCurrency, COUNT(*) AS row_count, CAST(ROUND(SUM(EffectiveCost), 2) AS DOUBLE) AS total_cost,
       MIN(day) AS earliest_date, MAX(day) AS latest_date
FROM l WHERE day >= $AS_OF - 30 GROUP BY 1 ORDER BY total_cost DESC
