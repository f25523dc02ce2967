-- Charges delivered more than once, per usage month and service.
WITH n AS (SELECT b, COUNT(*) AS n FROM billing_export b GROUP BY b HAVING COUNT(*) > 1),
e AS (SELECT CAST(date_trunc('month', timezone('UTC', b.usage_start_time)) AS DATE) AS month, b.service.description AS service_name, n - 1 AS extra,
             CAST(CAST(b.cost AS VARCHAR) AS DECIMAL(27,9))
               + coalesce(list_sum(list_transform(b.credits, lambda x: CAST(CAST(x.amount AS VARCHAR) AS DECIMAL(27,9)))), CAST(0 AS DECIMAL(27,9))) AS cost
      FROM n)
SELECT month, service_name, COUNT(*) AS repeated_charges, CAST(SUM(extra) AS BIGINT) AS extra_rows,
       CAST(ROUND(coalesce(SUM(CAST(cost AS DECIMAL(25,9)) * CAST(extra AS DECIMAL(12,0))), 0), 2) AS DOUBLE) AS overstated_cost
FROM e GROUP BY 1, 2 ORDER BY 1, 2 NULLS FIRST
