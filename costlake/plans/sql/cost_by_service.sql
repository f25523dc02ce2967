-- Top 20 services by usage cost over 30 days with their share of all usage cost.
WITH l AS (SELECT *, CAST(timezone('UTC', ChargePeriodStart) AS DATE) AS day, CAST(date_trunc('month', timezone('UTC', ChargePeriodStart)) AS DATE) AS month FROM gross_ledger), u AS (SELECT * FROM l WHERE ChargeCategory = 'usage'),
g AS (SELECT ServiceName, SUM(EffectiveCost) AS e, AVG(EffectiveCost) AS a, COUNT(*) AS n
      FROM u WHERE day >= $AS_OF - 30 GROUP BY 1),
s AS (SELECT *, 100.0 * CAST(e AS DOUBLE) / NULLIF(CAST(SUM(e) OVER () AS DOUBLE), 0) AS share FROM g)
SELECT ServiceName, CAST(ROUND(e, 2) AS DOUBLE) AS total_cost, CAST(ROUND(a, 4) AS DOUBLE) AS avg_cost_per_charge, n AS number_of_charges,
       ROUND(share, 2) AS percent_of_total
FROM s ORDER BY e DESC NULLS LAST, ServiceName ASC NULLS FIRST LIMIT 20
