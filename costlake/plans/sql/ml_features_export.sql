-- Daily features per service, region and pricing category for outside forecasting models.
-- Trailing averages are exact means of the rounded daily costs, rounded in hundredths.
WITH l AS (SELECT *, CAST(timezone('UTC', ChargePeriodStart) AS DATE) AS day, CAST(date_trunc('month', timezone('UTC', ChargePeriodStart)) AS DATE) AS month FROM gross_ledger), u AS (SELECT * FROM l WHERE ChargeCategory = 'usage'),
g AS (SELECT day AS usage_date, ServiceName, RegionId, PricingCategory,
             ROUND(SUM(EffectiveCost), 2) AS dc, CAST(ROUND(SUM(BilledCost), 2) AS DOUBLE) AS daily_billed_cost,
             CAST(ROUND(SUM(ConsumedQuantity), 2) AS DOUBLE) AS daily_quantity, CAST(ROUND(SUM(BilledCost) - SUM(EffectiveCost), 2) AS DOUBLE) AS daily_credits,
             COUNT(*) AS charge_count, COUNT(DISTINCT ResourceId) AS unique_resources
      FROM u WHERE day >= $AS_OF - 365 GROUP BY 1, 2, 3, 4),
w AS (SELECT *,
        SUM(CAST(dc * 100 AS HUGEINT)) OVER (o ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS s7,
        CAST(COUNT(dc) OVER (o ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS HUGEINT) AS n7,
        SUM(CAST(dc * 100 AS HUGEINT)) OVER (o ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS s30,
        CAST(COUNT(dc) OVER (o ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS HUGEINT) AS n30
      FROM g WINDOW o AS (PARTITION BY ServiceName ORDER BY usage_date ASC NULLS FIRST, RegionId ASC NULLS FIRST,
                                                           PricingCategory ASC NULLS FIRST))
SELECT usage_date, ServiceName, RegionId, PricingCategory, CAST(year(usage_date) AS INTEGER) AS year,
       CAST(month(usage_date) AS INTEGER) AS month, CAST(dayofweek(usage_date) + 1 AS INTEGER) AS day_of_week,
       CAST(dayofyear(usage_date) AS INTEGER) AS day_of_year,
       CASE WHEN dayofweek(usage_date) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
       CAST(dc AS DOUBLE) AS daily_cost, daily_billed_cost, daily_quantity, daily_credits, charge_count, unique_resources,
       CASE WHEN n7 > 0 THEN CAST(sign(s7) * ((abs(s7) * 2 + n7) // (2 * n7)) AS DOUBLE) / 100 END AS cost_7day_avg,
       CASE WHEN n30 > 0 THEN CAST(sign(s30) * ((abs(s30) * 2 + n30) // (2 * n30)) AS DOUBLE) / 100 END AS cost_30day_avg
FROM w ORDER BY usage_date DESC, ServiceName
