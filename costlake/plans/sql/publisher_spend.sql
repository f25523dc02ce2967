-- Usage cost by publisher and provider over 30 days.
WITH l AS (SELECT *, CAST(timezone('UTC', ChargePeriodStart) AS DATE) AS day, CAST(date_trunc('month', timezone('UTC', ChargePeriodStart)) AS DATE) AS month FROM gross_ledger), u AS (SELECT * FROM l WHERE ChargeCategory = 'usage'),
g AS (SELECT PublisherName, ProviderName, COUNT(DISTINCT ServiceName) AS s, SUM(EffectiveCost) AS e
      FROM u WHERE day >= $AS_OF - 30 GROUP BY 1, 2)
SELECT PublisherName, ProviderName, s AS number_of_services, CAST(ROUND(e, 2) AS DOUBLE) AS total_cost,
       ROUND(100.0 * CAST(e AS DOUBLE) / NULLIF(CAST(SUM(e) OVER () AS DOUBLE), 0), 2) AS percent_of_total_spend
FROM g ORDER BY e DESC
