-- Daily billed and effective totals computed straight from the raw export.
WITH b AS (SELECT *, CAST(timezone('UTC', usage_start_time) AS DATE) AS usage_date, list_sum(list_transform(credits, lambda c: c.amount)) AS cr FROM billing_export),
g AS (SELECT usage_date, SUM(cost) AS c, coalesce(SUM(cr), 0) AS cr FROM b WHERE usage_date >= $AS_OF - 7 GROUP BY 1)
SELECT usage_date, CAST(ROUND(CAST(CAST(c AS VARCHAR) AS DECIMAL(38,20)), 4) AS DOUBLE) AS source_cost_only, CAST(ROUND(CAST(CAST(c + cr AS VARCHAR) AS DECIMAL(38,20)), 4) AS DOUBLE) AS source_cost_plus_credits,
       CAST(ROUND(CAST(CAST(c AS VARCHAR) AS DECIMAL(38,20)), 4) AS DOUBLE) AS expected_billed_cost, CAST(ROUND(CAST(CAST(c + cr AS VARCHAR) AS DECIMAL(38,20)), 4) AS DOUBLE) AS expected_effective_cost,
       CAST(ROUND(CAST(CAST(cr AS VARCHAR) AS DECIMAL(38,20)), 4) AS DOUBLE) AS total_credits_applied
FROM g ORDER BY 1 DESC
