-- Share of each service's usage cost over 30 days carried by rows with an ownership tag.
WITH l AS (SELECT *, CAST(timezone('UTC', ChargePeriodStart) AS DATE) AS day, CAST(date_trunc('month', timezone('UTC', ChargePeriodStart)) AS DATE) AS month FROM gross_ledger), u AS (SELECT * FROM l WHERE ChargeCategory = 'usage'),
t AS (SELECT ServiceName, EffectiveCost,
             len(list_filter(Tags, lambda x: x.key IN ('environment', 'team', 'cost-center'))) > 0 AS tagged
      FROM u WHERE day >= $AS_OF - 30)
SELECT ServiceName, CAST(ROUND(SUM(EffectiveCost), 2) AS DOUBLE) AS total_cost,
       CAST(ROUND(coalesce(SUM(EffectiveCost) FILTER (WHERE tagged), 0), 2) AS DOUBLE) AS tagged_cost,
       ROUND(100.0 * CAST(coalesce(SUM(EffectiveCost) FILTER (WHERE tagged), 0) AS DOUBLE)
             / NULLIF(CAST(SUM(EffectiveCost) AS DOUBLE), 0), 2) AS tagged_pct
FROM t GROUP BY 1 ORDER BY total_cost DESC
