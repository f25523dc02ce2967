-- Daily credit totals by credit type over the last week.
WITH l AS (SELECT *, CAST(timezone('UTC', ChargePeriodStart) AS DATE) AS day, CAST(date_trunc('month', timezone('UTC', ChargePeriodStart)) AS DATE) AS month FROM gross_ledger),
c AS (SELECT day, ServiceName, unnest(x_Credits) AS cr FROM l WHERE day >= $AS_OF - 7)
SELECT day AS usage_date, cr.Type AS credit_type, COUNT(*) AS row_count,
       CAST(ROUND(SUM(cr.Amount), 2) AS DOUBLE) AS total_credit_amount, COUNT(DISTINCT ServiceName) AS services_with_credits
FROM c GROUP BY 1, 2 ORDER BY 1 DESC, total_credit_amount
