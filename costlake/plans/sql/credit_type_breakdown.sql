-- Daily raw credit totals by credit type.
WITH b AS (SELECT *, CAST(timezone('UTC', usage_start_time) AS DATE) AS usage_date, list_sum(list_transform(credits, lambda c: c.amount)) AS cr FROM billing_export),
c AS (SELECT usage_date, unnest(credits) AS x FROM b WHERE usage_date >= $AS_OF - 7)
SELECT usage_date, x.type AS credit_type, COUNT(*) AS occurrences, CAST(ROUND(CAST(CAST(SUM(x.amount) AS VARCHAR) AS DECIMAL(38,20)), 4) AS DOUBLE) AS total_credit_amount,
       CAST(ROUND(CAST(CAST(SUM(x.amount) / COUNT(x.amount) AS VARCHAR) AS DECIMAL(38,20)), 6) AS DOUBLE) AS avg_credit_amount
FROM c GROUP BY 1, 2 ORDER BY 1 DESC, total_credit_amount
