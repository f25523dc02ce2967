-- Commitment-covered rows by commitment category over the last week.
WITH l AS (SELECT *, CAST(timezone('UTC', ChargePeriodStart) AS DATE) AS day, CAST(date_trunc('month', timezone('UTC', ChargePeriodStart)) AS DATE) AS month FROM gross_ledger)
SELECT CommitmentDiscountCategory, COUNT(*) AS row_count, COUNT(DISTINCT CommitmentDiscountId) AS distinct_commitments,
       COUNT(DISTINCT CommitmentDiscountName) AS distinct_commitment_names, CAST(ROUND(SUM(EffectiveCost), 2) AS DOUBLE) AS total_cost
FROM l WHERE CommitmentDiscountCategory IS NOT NULL AND day >= $AS_OF - 7 GROUP BY 1 ORDER BY total_cost DESC
