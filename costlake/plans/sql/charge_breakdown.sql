-- Monthly billed and effective cost by charge category and class, last 6 months.
WITH l AS (SELECT *, CAST(timezone('UTC', ChargePeriodStart) AS DATE) AS day, CAST(date_trunc('month', timezone('UTC', ChargePeriodStart)) AS DATE) AS month FROM gross_ledger)
SELECT month, ChargeCategory, ChargeClass, CAST(ROUND(SUM(BilledCost), 2) AS DOUBLE) AS total_billed,
       CAST(ROUND(SUM(EffectiveCost), 2) AS DOUBLE) AS total_effective, COUNT(*) AS number_of_charges
FROM l WHERE day >= CAST($AS_OF - INTERVAL 6 MONTH AS DATE)
GROUP BY 1, 2, 3 ORDER BY 1 DESC, total_effective DESC
