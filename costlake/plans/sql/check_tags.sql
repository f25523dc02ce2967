-- Tag elements per tag source over the last week.
WITH l AS (SELECT *, CAST(timezone('UTC', ChargePeriodStart) AS DATE) AS day, CAST(date_trunc('month', timezone('UTC', ChargePeriodStart)) AS DATE) AS month FROM gross_ledger),
t AS (SELECT EffectiveCost, unnest(Tags) AS tag FROM l WHERE day >= $AS_OF - 7)
SELECT tag.x_type AS tag_type, COUNT(*) AS row_count, COUNT(DISTINCT tag.key) AS distinct_keys,
       CAST(ROUND(SUM(EffectiveCost), 2) AS DOUBLE) AS tagged_cost
FROM t GROUP BY 1 ORDER BY tagged_cost DESC
