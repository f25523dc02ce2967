-- Monthly credit totals by credit type over six months.
WITH l AS (SELECT *, CAST(timezone('UTC', ChargePeriodStart) AS DATE) AS day, CAST(date_trunc('month', timezone('UTC', ChargePeriodStart)) AS DATE) AS month FROM gross_ledger),
c AS (SELECT month, ServiceName, unnest(x_Credits) AS cr FROM l WHERE day >= CAST($AS_OF - INTERVAL 6 MONTH AS DATE))
SELECT month, cr.Type AS credit_type, COUNT(*) AS number_of_credits, CAST(ROUND(SUM(cr.Amount), 2) AS DOUBLE) AS total_credit_amount,
       COUNT(DISTINCT ServiceName) AS services_receiving_credits
FROM c GROUP BY 1, 2 ORDER BY 1 DESC, total_credit_amount
