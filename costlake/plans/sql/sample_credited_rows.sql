-- The twenty credited raw rows of the last three days with the largest absolute cost.
WITH b AS (SELECT *, CAST(timezone('UTC', usage_start_time) AS DATE) AS usage_date, list_sum(list_transform(credits, lambda c: c.amount)) AS cr FROM billing_export)
SELECT usage_date, service.description AS service, sku.description AS sku, CAST(ROUND(CAST(CAST(cost AS VARCHAR) AS DECIMAL(38,20)), 4) AS DOUBLE) AS cost, credits,
       cr AS total_credits, CAST(ROUND(CAST(CAST(cost + coalesce(cr, 0) AS VARCHAR) AS DECIMAL(38,20)), 4) AS DOUBLE) AS effective_cost
FROM b WHERE usage_date >= $AS_OF - 3 AND len(credits) > 0
ORDER BY abs(b.cost) DESC NULLS LAST, usage_date ASC NULLS FIRST, service.description ASC NULLS FIRST,
         sku.description ASC NULLS FIRST, export_time ASC NULLS FIRST
LIMIT 20
