-- Daily ledger totals against the raw export over the last week.
WITH l AS (SELECT *, CAST(timezone('UTC', ChargePeriodStart) AS DATE) AS day, CAST(date_trunc('month', timezone('UTC', ChargePeriodStart)) AS DATE) AS month FROM gross_ledger), b AS (SELECT *, CAST(timezone('UTC', usage_start_time) AS DATE) AS usage_date, list_sum(list_transform(credits, lambda c: c.amount)) AS cr FROM billing_export),
led AS (SELECT day AS usage_date, SUM(BilledCost) AS lb, SUM(EffectiveCost) AS le FROM l WHERE day >= $AS_OF - 7 GROUP BY 1),
src AS (SELECT usage_date, SUM(cost) AS sc, SUM(cost) + coalesce(SUM(cr), 0) AS se FROM b
        WHERE usage_date >= $AS_OF - 7 GROUP BY 1)
SELECT coalesce(led.usage_date, src.usage_date) AS usage_date,
       CAST(ROUND(led.lb, 2) AS DOUBLE) AS ledger_billed_cost, CAST(ROUND(CAST(CAST(src.sc AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS source_cost,
       CAST(ROUND(CAST(CAST(CAST(led.lb AS DOUBLE) - src.sc AS VARCHAR) AS DECIMAL(38,20)), 4) AS DOUBLE) AS cost_difference,
       CAST(ROUND(led.le, 2) AS DOUBLE) AS ledger_effective_cost, CAST(ROUND(CAST(CAST(src.se AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS source_effective_cost,
       CAST(ROUND(CAST(CAST(CAST(led.le AS DOUBLE) - src.se AS VARCHAR) AS DECIMAL(38,20)), 4) AS DOUBLE) AS effective_cost_difference
FROM led FULL OUTER JOIN src ON led.usage_date = src.usage_date ORDER BY 1 DESC
