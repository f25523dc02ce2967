-- Monthly cost per service over the last 90 days, as the stored ledger gives it.
SELECT ServiceName, CAST(date_trunc('month', timezone('UTC', ChargePeriodStart)) AS DATE) AS month,
       CAST(ROUND(SUM(EffectiveCost), 2) AS DOUBLE) AS monthly_cost
FROM gross_ledger WHERE CAST(timezone('UTC', ChargePeriodStart) AS DATE) >= $AS_OF - 90
GROUP BY 1, 2 ORDER BY month DESC, monthly_cost DESC
