-- The best daily commitment per service, found by trying every daily cost.
WITH u AS (SELECT *, CAST(timezone('UTC', ChargePeriodStart) AS DATE) AS day FROM gross_ledger WHERE ChargeCategory = 'usage'),
w AS (SELECT * FROM u WHERE day >= $AS_OF - 90 AND day < $AS_OF),
r AS (SELECT coalesce(least(greatest(1 - CAST(SUM(EffectiveCost) AS DOUBLE) / NULLIF(CAST(SUM(BilledCost) AS DOUBLE), 0), 0), 1), 0) AS r
      FROM w WHERE CommitmentDiscountCategory IS NOT NULL),
s AS (SELECT DISTINCT ServiceName FROM w WHERE PricingCategory = 'standard'),
x AS (SELECT s.ServiceName, d.day, greatest(coalesce(SUM(EffectiveCost), 0), 0) AS x
      FROM s CROSS JOIN (SELECT CAST(unnest(generate_series($AS_OF - 90, $AS_OF - 1, INTERVAL 1 DAY)) AS DATE) AS day) d
      LEFT JOIN w ON w.day = d.day AND w.ServiceName IS NOT DISTINCT FROM s.ServiceName AND PricingCategory = 'standard' GROUP BY 1, 2),
c AS (SELECT DISTINCT ServiceName, x AS c FROM x UNION SELECT ServiceName, 0 FROM s),
v AS (SELECT c.ServiceName, c.c, AVG(CAST(x AS DOUBLE)) AS mean, CAST(SUM(least(x, c)) AS DOUBLE) - 90 * (1 - ANY_VALUE(r)) * CAST(c.c AS DOUBLE) AS saving,
             COUNT(*) FILTER (WHERE x >= c) AS days
      FROM c JOIN x ON c.ServiceName IS NOT DISTINCT FROM x.ServiceName CROSS JOIN r GROUP BY 1, 2)
SELECT ServiceName, ROUND(mean, 2) AS avg_on_demand_cost, CAST(ROUND(c, 2) AS DOUBLE) AS recommended_daily_commitment,
       ROUND(saving, 2) AS estimated_saving, CASE WHEN c > 0 THEN days END AS days_fully_used
FROM v QUALIFY ROW_NUMBER() OVER (PARTITION BY ServiceName ORDER BY ROUND(saving, 6) DESC, c) = 1
ORDER BY estimated_saving DESC, ServiceName NULLS FIRST
