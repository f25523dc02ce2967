-- Daily raw cost and credits by cost type as exported.
WITH b AS (SELECT *, CAST(timezone('UTC', usage_start_time) AS DATE) AS usage_date, list_sum(list_transform(credits, lambda c: c.amount)) AS cr FROM billing_export),
g AS (SELECT usage_date, cost_type, COUNT(*) AS n, SUM(cost) AS c, SUM(cr) AS cr FROM b
      WHERE usage_date >= $AS_OF - 7 GROUP BY 1, 2)
SELECT usage_date, cost_type, n AS row_count, CAST(ROUND(CAST(CAST(c AS VARCHAR) AS DECIMAL(38,20)), 4) AS DOUBLE) AS total_cost, CAST(ROUND(CAST(CAST(cr AS VARCHAR) AS DECIMAL(38,20)), 4) AS DOUBLE) AS total_credits,
       CAST(ROUND(CAST(CAST(c + coalesce(cr, 0) AS VARCHAR) AS DECIMAL(38,20)), 4) AS DOUBLE) AS net_cost
FROM g ORDER BY 1 DESC, total_cost DESC
