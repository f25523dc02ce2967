-- Daily profile of raw credits over the last week.
WITH b AS (SELECT *, CAST(timezone('UTC', usage_start_time) AS DATE) AS usage_date, list_sum(list_transform(credits, lambda c: c.amount)) AS cr FROM billing_export)
SELECT usage_date, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE len(credits) > 0) AS rows_with_credits,
       SUM(cost) AS total_cost, SUM(cr) AS total_credits, AVG(cr) AS avg_credit_per_row,
       MIN(cr) AS min_credit, MAX(cr) AS max_credit
FROM b WHERE usage_date >= $AS_OF - 7 GROUP BY 1 ORDER BY 1 DESC
