-- Each service's monthly change in usage cost, split into its causes.
WITH i AS (SELECT CAST(date_trunc('month', timezone('UTC', ChargePeriodStart)) AS DATE) AS month, ServiceName, SkuId, RegionId, ConsumedUnit,
                  CAST(coalesce(SUM(ConsumedQuantity), 0) AS DOUBLE) AS q, CAST(coalesce(SUM(BilledCost), 0) AS DOUBLE) AS b, CAST(coalesce(SUM(EffectiveCost), 0) AS DOUBLE) AS e
           FROM gross_ledger WHERE ChargeCategory = 'usage' GROUP BY ALL),
m AS (SELECT DISTINCT a.month FROM i a JOIN i b ON b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)),
p AS (SELECT CAST(month + INTERVAL 1 MONTH AS DATE) AS month, * EXCLUDE (month) FROM i),
j AS (SELECT coalesce(i.month, p.month) AS month, coalesce(i.ServiceName, p.ServiceName) AS ServiceName,
             p.q AS q0, p.b AS b0, p.e AS e0, i.q AS q1, i.b AS b1, i.e AS e1
      FROM i FULL JOIN p ON i.month = p.month AND i.ServiceName IS NOT DISTINCT FROM p.ServiceName AND i.SkuId IS NOT DISTINCT FROM p.SkuId
        AND i.RegionId IS NOT DISTINCT FROM p.RegionId AND i.ConsumedUnit IS NOT DISTINCT FROM p.ConsumedUnit)
SELECT month, ServiceName, ROUND(coalesce(SUM(e0), 0), 2) AS previous_cost, ROUND(coalesce(SUM(e1), 0), 2) AS current_cost,
       ROUND(coalesce(SUM(e1), 0) - coalesce(SUM(e0), 0), 2) AS cost_change,
       ROUND(coalesce(SUM(e1) FILTER (WHERE e0 IS NULL), 0), 2) AS new_cost,
       ROUND(coalesce(-SUM(e0) FILTER (WHERE e1 IS NULL), 0), 2) AS ended_cost,
       ROUND(coalesce(SUM((q1 - q0) * b0 / q0) FILTER (WHERE q0 > 0 AND q1 > 0), 0), 2) AS volume_effect,
       ROUND(coalesce(SUM(b1 - q1 * b0 / q0) FILTER (WHERE q0 > 0 AND q1 > 0), 0), 2) AS rate_effect,
       ROUND(coalesce(SUM((e1 - b1) - (e0 - b0)) FILTER (WHERE q0 > 0 AND q1 > 0), 0), 2) AS credit_effect,
       ROUND(coalesce(SUM(e1 - e0) FILTER (WHERE NOT (q0 > 0 AND q1 > 0)), 0), 2) AS other_effect
FROM j WHERE month IN (FROM m) GROUP BY 1, 2 ORDER BY month DESC, ABS(cost_change) DESC, ServiceName NULLS FIRST
