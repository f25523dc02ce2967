-- Usage cost over 30 days allocated to ownership tag keys and values, by tag source.
WITH l AS (SELECT *, CAST(timezone('UTC', ChargePeriodStart) AS DATE) AS day, CAST(date_trunc('month', timezone('UTC', ChargePeriodStart)) AS DATE) AS month FROM gross_ledger), u AS (SELECT * FROM l WHERE ChargeCategory = 'usage'),
t AS (SELECT ResourceId, ServiceName, EffectiveCost, unnest(Tags) AS tag FROM u WHERE day >= $AS_OF - 30)
SELECT tag.key AS tag_key, tag.value AS tag_value, tag.x_type AS tag_type,
       COUNT(DISTINCT ResourceId) AS tagged_resources, CAST(ROUND(SUM(EffectiveCost), 2) AS DOUBLE) AS total_cost,
       (CAST(sign(SUM(CAST(EffectiveCost * 1000000000 AS HUGEINT))) * ((abs(SUM(CAST(EffectiveCost * 1000000000 AS HUGEINT))) * 10000 * 2 + NULLIF(CAST(COUNT(EffectiveCost) AS HUGEINT), 0) * 1000000000) // (2 * NULLIF(CAST(COUNT(EffectiveCost) AS HUGEINT), 0) * 1000000000)) AS DOUBLE) / 10000) AS avg_cost_per_charge, COUNT(DISTINCT ServiceName) AS services_used
FROM t WHERE tag.key IN ('environment', 'team', 'project', 'cost-center', 'application')
GROUP BY 1, 2, 3 ORDER BY total_cost DESC, 1, 2, 3
