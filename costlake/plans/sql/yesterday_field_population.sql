-- Yesterday's identifiers and NULL costs or categories.
WITH l AS (SELECT *, CAST(timezone('UTC', ChargePeriodStart) AS DATE) AS day, CAST(date_trunc('month', timezone('UTC', ChargePeriodStart)) AS DATE) AS month FROM gross_ledger)
SELECT COUNT(*) AS total_rows, COUNT(DISTINCT BillingAccountId) AS billing_accounts,
       COUNT(DISTINCT ServiceName) AS services, COUNT(DISTINCT RegionId) AS regions,
       COUNT(*) FILTER (WHERE EffectiveCost IS NULL) AS null_effective_cost,
       COUNT(*) FILTER (WHERE ChargeCategory IS NULL) AS null_charge_category
FROM l WHERE day = $AS_OF - 1
