-- Monthly usage cost by pricing category with its share of the month, last 12 months.
WITH l AS (SELECT *, CAST(timezone('UTC', ChargePeriodStart) AS DATE) AS day, CAST(date_trunc('month', timezone('UTC', ChargePeriodStart)) AS DATE) AS month FROM gross_ledger), u AS (SELECT * FROM l WHERE ChargeCategory = 'usage'),
g AS (SELECT month, PricingCategory, ROUND(SUM(EffectiveCost), 2) AS tc, COUNT(*) AS n
      FROM u WHERE PricingCategory IS NOT NULL AND day >= CAST($AS_OF - INTERVAL 12 MONTH AS DATE)
      GROUP BY 1, 2)
SELECT month, PricingCategory, CAST(tc AS DOUBLE) AS total_cost, n AS number_of_charges,
       ROUND(100.0 * CAST(tc AS DOUBLE) / NULLIF(CAST(SUM(tc) OVER (PARTITION BY month) AS DOUBLE), 0), 2)
         AS percent_of_monthly_spend
FROM g ORDER BY month DESC, total_cost DESC
