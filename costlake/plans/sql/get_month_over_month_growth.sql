-- Monthly usage cost per service over six months with change from the previous month.
WITH l AS (SELECT *, CAST(timezone('UTC', ChargePeriodStart) AS DATE) AS day, CAST(date_trunc('month', timezone('UTC', ChargePeriodStart)) AS DATE) AS month FROM gross_ledger), u AS (SELECT * FROM l WHERE ChargeCategory = 'usage'),
g AS (SELECT month, ServiceName, ROUND(SUM(EffectiveCost), 2) AS mc FROM u
      WHERE day >= CAST($AS_OF - INTERVAL 6 MONTH AS DATE) GROUP BY 1, 2),
k AS (SELECT *, LAG(mc) OVER (PARTITION BY ServiceName ORDER BY month) AS prev FROM g)
SELECT month, ServiceName, CAST(mc AS DOUBLE) AS monthly_cost, CAST(prev AS DOUBLE) AS previous_month_cost,
       CAST(ROUND(mc - prev, 2) AS DOUBLE) AS month_over_month_change,
       ROUND(100.0 * CAST(mc - prev AS DOUBLE) / NULLIF(CAST(prev AS DOUBLE), 0), 2) AS percent_change
FROM k ORDER BY month DESC, monthly_cost DESC
