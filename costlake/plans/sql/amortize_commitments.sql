-- Projects' cost once commitment fees are carried by the usage they cover.
WITH r AS (
  SELECT CAST(date_trunc('month', timezone('UTC', usage_start_time)) AS DATE) AS month, billing_account_id AS sub_account, currency, project.id AS project_id,
         coalesce(lower(cost_type) = 'regular', false) AS usage_row,
         coalesce(lower(cost_type) = 'regular' AND starts_with(lower(sku.description), 'commitment'), false) AS fee_row,
         coalesce(CAST(CAST(cost AS VARCHAR) AS DECIMAL(27,9))
           + coalesce(list_sum(list_transform(credits, lambda x: CAST(CAST(x.amount AS VARCHAR) AS DECIMAL(27,9)))), CAST(0 AS DECIMAL(27,9))), 0) AS e,
         -coalesce(list_sum(list_transform(list_filter(credits, lambda x: x.type IN ('COMMITTED_USAGE_DISCOUNT', 'COMMITTED_USAGE_DISCOUNT_DOLLAR_BASE')),
                                           lambda x: CAST(CAST(x.amount AS VARCHAR) AS DECIMAL(27,9)))), CAST(0 AS DECIMAL(27,9))) AS c
  FROM billing_export),
p AS (SELECT month, sub_account, currency, project_id, SUM(e) AS e, coalesce(SUM(e) FILTER (WHERE fee_row), 0) AS fee,
             coalesce(SUM(c) FILTER (WHERE usage_row AND NOT fee_row AND c > 0), 0) AS c
      FROM r GROUP BY ALL),
g AS (SELECT *, SUM(fee) OVER w AS fees, SUM(c) OVER w AS covered FROM p WINDOW w AS (PARTITION BY month, sub_account, currency)),
s AS (SELECT *, CASE WHEN covered > 0 THEN fee ELSE 0 END AS fee_out,
             CAST(CASE WHEN covered > 0 THEN CAST(fees AS DOUBLE) * CAST(c AS DOUBLE) / CAST(covered AS DOUBLE) ELSE 0 END AS DECIMAL(38,12)) AS fee_in FROM g)
SELECT month, sub_account, currency, project_id, CAST(ROUND(e, 2) AS DOUBLE) AS effective_cost, CAST(ROUND(fee_out, 2) AS DOUBLE) AS fees_out,
       CAST(ROUND(fee_in, 2) AS DOUBLE) AS fees_in, CAST(ROUND(CAST(e - fee_out AS DECIMAL(30,9)) + fee_in, 2) AS DOUBLE) AS amortized_cost
FROM s ORDER BY month, sub_account, currency, project_id NULLS FIRST
