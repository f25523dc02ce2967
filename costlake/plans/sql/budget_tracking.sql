-- Recent months' usage cost against their budgets, with a status.
WITH l AS (SELECT *, CAST(timezone('UTC', ChargePeriodStart) AS DATE) AS day, CAST(date_trunc('month', timezone('UTC', ChargePeriodStart)) AS DATE) AS month FROM gross_ledger), u AS (SELECT * FROM l WHERE ChargeCategory = 'usage'),
a AS (SELECT month, ROUND(SUM(EffectiveCost), 2) AS ac FROM u
      WHERE day >= CAST(date_trunc('month', $AS_OF - INTERVAL 6 MONTH) AS DATE) GROUP BY 1),
b AS (SELECT month, CAST(monthly_budget AS DOUBLE) AS bud FROM monthly_budgets
      WHERE month >= CAST(date_trunc('month', $AS_OF - INTERVAL 6 MONTH) AS DATE)
        AND month <= CAST(date_trunc('month', $AS_OF) AS DATE))
SELECT a.month, CAST(a.ac AS DOUBLE) AS actual_cost, b.bud AS monthly_budget,
       ROUND(CAST(a.ac AS DOUBLE) - b.bud, 2) AS variance,
       ROUND(100.0 * CAST(a.ac AS DOUBLE) / NULLIF(b.bud, 0), 2) AS percent_of_budget,
       CASE WHEN a.ac > 1.1 * b.bud THEN 'Over Budget (>10%)' WHEN a.ac > b.bud THEN 'Over Budget'
            WHEN a.ac > 0.9 * b.bud THEN 'Near Budget' ELSE 'Under Budget' END AS budget_status
FROM a JOIN b ON a.month = b.month ORDER BY 1 DESC
