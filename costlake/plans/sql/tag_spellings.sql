-- Tags whose key or value is mostly spelled otherwise.
WITH r AS (
  SELECT unnest(list_concat(coalesce(list_transform(labels, lambda x: {'k': x.key, 'v': x.value}), []),
                            coalesce(list_transform(system_labels, lambda x: {'k': x.key, 'v': x.value}), []),
                            coalesce(list_transform(project.labels, lambda x: {'k': x.key, 'v': x.value}), []),
                            coalesce(list_transform(tags, lambda x: {'k': x.key, 'v': x.value}), []))) AS t,
         CAST(CAST(cost AS VARCHAR) AS DECIMAL(27,9))
           + coalesce(list_sum(list_transform(credits, lambda x: CAST(CAST(x.amount AS VARCHAR) AS DECIMAL(27,9)))), CAST(0 AS DECIMAL(27,9))) AS e
  FROM billing_export),
p AS (SELECT t.k AS k, t.v AS v, COUNT(*) AS n, coalesce(SUM(e), 0) AS cost,
             trim(regexp_replace(lower(nfc_normalize(t.k)), '[\s\pZ_-]+', ' ', 'g')) AS pk, trim(regexp_replace(lower(nfc_normalize(t.v)), '[\s\pZ_-]+', ' ', 'g')) AS pv
      FROM r WHERE t.k IS NOT NULL AND t.v IS NOT NULL GROUP BY t.k, t.v),
k AS (SELECT pk, k AS best_k FROM (SELECT pk, k, SUM(n) AS n FROM p GROUP BY 1, 2) QUALIFY ROW_NUMBER() OVER (PARTITION BY pk ORDER BY n DESC, k) = 1),
v AS (SELECT pk, pv, v AS best_v FROM (SELECT pk, pv, v, SUM(n) AS n FROM p GROUP BY 1, 2, 3) QUALIFY ROW_NUMBER() OVER (PARTITION BY pk, pv ORDER BY n DESC, v) = 1)
SELECT k AS tag_key, v AS tag_value, best_k AS suggested_key, best_v AS suggested_value, n AS tagged_charges, CAST(ROUND(cost, 2) AS DOUBLE) AS cost
FROM p JOIN k USING (pk) JOIN v USING (pk, pv) WHERE k <> best_k OR v <> best_v ORDER BY 3, 4, 5 DESC, 1, 2
