-- Commitments that have lapsed or carry large savings, and what losing them would cost.
WITH l AS (SELECT *, CAST(timezone('UTC', ChargePeriodStart) AS DATE) AS day, CAST(date_trunc('month', timezone('UTC', ChargePeriodStart)) AS DATE) AS month FROM gross_ledger), u AS (SELECT * FROM l WHERE ChargeCategory = 'usage'),
g AS (SELECT ServiceName, CommitmentDiscountId, CommitmentDiscountName, MIN(day) AS first_seen, MAX(day) AS last_seen,
             ROUND(AVG(EffectiveCost) FILTER (WHERE day >= $AS_OF - 30), 2) AS e,
             ROUND(AVG(BilledCost) FILTER (WHERE day >= $AS_OF - 30), 2) AS b
      FROM u WHERE CommitmentDiscountId IS NOT NULL AND day >= $AS_OF - 90 GROUP BY 1, 2, 3),
s AS (SELECT *, CASE WHEN last_seen < $AS_OF - 7 THEN 'Expired'
                     WHEN last_seen - first_seen > 330 THEN 'Expiring Soon' ELSE 'Active' END AS st,
             ROUND(b - e, 2) AS ds FROM g)
SELECT ServiceName, CommitmentDiscountId, CommitmentDiscountName, st AS commitment_status, last_seen,
       CAST(e AS DOUBLE) AS current_daily_cost, CAST(b AS DOUBLE) AS cost_without_commitment,
       CAST(ds AS DOUBLE) AS daily_savings, CAST(ROUND(ds * 30, 2) AS DOUBLE) AS monthly_impact_if_expires,
       CAST(ROUND((b - e) * 365, 2) AS DOUBLE) AS annual_savings
FROM s WHERE st <> 'Active' OR ds > 10 ORDER BY monthly_impact_if_expires DESC
