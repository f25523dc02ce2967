-- Usage cost per value of the team tag key across all tag sources, last 30 days.
WITH l AS (SELECT *, CAST(timezone('UTC', ChargePeriodStart) AS DATE) AS day, CAST(date_trunc('month', timezone('UTC', ChargePeriodStart)) AS DATE) AS month FROM gross_ledger), u AS (SELECT * FROM l WHERE ChargeCategory = 'usage'),
t AS (SELECT ResourceId, ServiceName, EffectiveCost, unnest(Tags) AS tag FROM u WHERE day >= $AS_OF - 30)
SELECT tag.key AS tag_key, tag.value AS tag_value, COUNT(DISTINCT ResourceId) AS tagged_resources,
       CAST(ROUND(SUM(EffectiveCost), 2) AS DOUBLE) AS total_cost, COUNT(DISTINCT ServiceName) AS services_used
FROM t WHERE tag.key = 'team' GROUP BY 1, 2 ORDER BY total_cost DESC
