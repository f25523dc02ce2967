-- The whole monthly bill by team; leftover cents go to the largest fractions.
WITH b AS (
  SELECT CAST(date_trunc('month', timezone('UTC', usage_start_time)) AS DATE) AS month, currency,
         list_filter(list_concat(coalesce(list_transform(labels, lambda x: {'k': x.key, 'v': x.value}), []),
                                 coalesce(list_transform(system_labels, lambda x: {'k': x.key, 'v': x.value}), []),
                                 coalesce(list_transform(project.labels, lambda x: {'k': x.key, 'v': x.value}), []),
                                 coalesce(list_transform(tags, lambda x: {'k': x.key, 'v': x.value}), [])), lambda t: t.k = 'team' AND t.v IS NOT NULL)[1].v AS team,
         coalesce(CAST(CAST(cost AS VARCHAR) AS DECIMAL(27,9))
           + coalesce(list_sum(list_transform(credits, lambda x: CAST(CAST(x.amount AS VARCHAR) AS DECIMAL(27,9)))), CAST(0 AS DECIMAL(27,9))), 0) AS e
  FROM billing_export),
g AS (SELECT month, currency, SUM(e) AS bill, coalesce(SUM(e) FILTER (WHERE team IS NULL), 0) AS u, coalesce(SUM(e) FILTER (WHERE team IS NOT NULL), 0) AS d FROM b GROUP BY 1, 2),
t AS (SELECT b.month, b.currency, team, SUM(e) AS direct FROM b WHERE team IS NOT NULL GROUP BY 1, 2, 3),
l AS (SELECT t.*, CASE WHEN d > 0 THEN CAST(u AS DOUBLE) * CAST(direct AS DOUBLE) / CAST(d AS DOUBLE) ELSE 0 END AS shared, bill
      FROM t JOIN g ON t.month = g.month AND t.currency IS NOT DISTINCT FROM g.currency
      UNION ALL SELECT month, currency, NULL, 0, CAST(u AS DOUBLE), bill FROM g WHERE d <= 0),
c AS (SELECT *, CAST(direct AS DOUBLE) + shared AS x, FLOOR(ROUND((CAST(direct AS DOUBLE) + shared) * 100, 6)) AS cents FROM l)
SELECT month, currency, team, CAST(ROUND(direct, 2) AS DOUBLE) AS direct_cost, ROUND(shared, 2) AS shared_cost,
       (cents + CASE WHEN ROW_NUMBER() OVER (w ORDER BY x * 100 - cents DESC, team NULLS FIRST) <= CAST(ROUND(bill, 2) AS DOUBLE) * 100 - SUM(cents) OVER w + 0.5 THEN 1 ELSE 0 END) / 100 AS charged_cost
FROM c WINDOW w AS (PARTITION BY month, currency) ORDER BY month, currency NULLS FIRST, charged_cost DESC, team NULLS LAST
