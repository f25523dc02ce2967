-- Rows, distinct identifiers and NULL counts of required fields over the last week.
WITH l AS (SELECT *, CAST(timezone('UTC', ChargePeriodStart) AS DATE) AS day, CAST(date_trunc('month', timezone('UTC', ChargePeriodStart)) AS DATE) AS month FROM gross_ledger)
SELECT COUNT(*) AS total_rows, COUNT(DISTINCT BillingAccountId) AS billing_accounts,
       COUNT(DISTINCT ServiceName) AS services, COUNT(DISTINCT RegionId) AS regions,
       COUNT(DISTINCT ResourceId) AS resources,
       COUNT(*) FILTER (WHERE EffectiveCost IS NULL) AS null_effective_cost,
       COUNT(*) FILTER (WHERE BilledCost IS NULL) AS null_billed_cost,
       COUNT(*) FILTER (WHERE ContractedCost IS NULL) AS null_contracted_cost,
       COUNT(*) FILTER (WHERE ChargeCategory IS NULL) AS null_charge_category,
       COUNT(*) FILTER (WHERE BillingCurrency IS NULL) AS null_currency,
       COUNT(*) FILTER (WHERE ProviderName IS NULL) AS null_provider,
       COUNT(*) FILTER (WHERE ChargePeriodStart IS NULL) AS null_charge_start,
       COUNT(*) FILTER (WHERE ChargePeriodEnd IS NULL) AS null_charge_end,
       COUNT(*) FILTER (WHERE BillingPeriodStart IS NULL) AS null_billing_start,
       COUNT(*) FILTER (WHERE ChargeCategory = 'usage' AND ConsumedQuantity IS NULL) AS null_consumed_qty,
       COUNT(*) FILTER (WHERE ChargeCategory = 'usage' AND PricingCategory IS NULL) AS null_pricing_category
FROM l WHERE day >= $AS_OF - 7
