-- Monthly cost in USD of each resource path and everything in it.
WITH r AS (
  SELECT CAST(date_trunc('month', timezone('UTC', usage_start_time)) AS DATE) AS month, coalesce(project.ancestors, []) AS up, project.id AS project,
         currency_conversion_rate > 0 IS TRUE AS usable, currency_conversion_rate AS rate,
         CAST(CAST(cost AS VARCHAR) AS DECIMAL(27,9))
           + coalesce(list_sum(list_transform(credits, lambda x: CAST(CAST(x.amount AS VARCHAR) AS DECIMAL(27,9)))), CAST(0 AS DECIMAL(27,9))) AS e
  FROM billing_export),
s AS (SELECT month, up, project, usable, COUNT(*) AS n, CASE WHEN usable THEN CAST(coalesce(CAST(SUM(e) AS DOUBLE), 0) / rate AS DECIMAL(38,12)) ELSE 0 END AS usd
      FROM r GROUP BY month, up, project, usable, rate),
l AS (SELECT *, unnest(range(1, len(up) + 2)) AS level FROM s)
SELECT month, list_transform(up[level:], lambda a: a.resource_name) AS path, MAX(up[level].display_name) AS name, COUNT(DISTINCT project) AS projects,
       CAST(ROUND(coalesce(SUM(usd) FILTER (WHERE level = 1), 0), 2) AS DOUBLE) AS own_cost, CAST(ROUND(SUM(usd), 2) AS DOUBLE) AS total_cost,
       CAST(coalesce(SUM(n) FILTER (WHERE NOT usable), 0) AS BIGINT) AS unconverted_charges
FROM l GROUP BY 1, 2 ORDER BY 1, len(path), 2
