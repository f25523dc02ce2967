-- Monthly savings on commitment-covered rows by commitment category, last 6 months.
WITH l AS (SELECT *, CAST(timezone('UTC', ChargePeriodStart) AS DATE) AS day, CAST(date_trunc('month', timezone('UTC', ChargePeriodStart)) AS DATE) AS month FROM gross_ledger),
g AS (SELECT month, CommitmentDiscountCategory, COUNT(DISTINCT CommitmentDiscountId) AS k,
             SUM(BilledCost) AS b, SUM(EffectiveCost) AS e
      FROM l WHERE CommitmentDiscountCategory IS NOT NULL AND day >= CAST($AS_OF - INTERVAL 6 MONTH AS DATE)
      GROUP BY 1, 2)
SELECT month, CommitmentDiscountCategory, k AS number_of_commitments, CAST(ROUND(b, 2) AS DOUBLE) AS billed_cost,
       CAST(ROUND(e, 2) AS DOUBLE) AS effective_cost, CAST(ROUND(b - e, 2) AS DOUBLE) AS commitment_savings,
       ROUND(100.0 * CAST(b - e AS DOUBLE) / NULLIF(CAST(b AS DOUBLE), 0), 2) AS savings_percentage
FROM g ORDER BY month DESC, commitment_savings DESC
