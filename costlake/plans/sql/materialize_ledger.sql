-- The stored gross ledger: every ledger row with its UTC charge date.
SELECT * REPLACE (CAST(ConsumedQuantity AS DECIMAL(27,9)) AS ConsumedQuantity, timezone('UTC', BillingPeriodStart) AS BillingPeriodStart, timezone('UTC', BillingPeriodEnd) AS BillingPeriodEnd, timezone('UTC', ChargePeriodStart) AS ChargePeriodStart, timezone('UTC', ChargePeriodEnd) AS ChargePeriodEnd, timezone('UTC', x_ExportTime) AS x_ExportTime), CAST(timezone('UTC', ChargePeriodStart) AS DATE) AS charge_date FROM gross_ledger
