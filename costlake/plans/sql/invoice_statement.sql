-- What each invoice month bills per sub-account and currency.
WITH b AS (
  SELECT *, CAST(CAST(cost AS VARCHAR) AS DECIMAL(27,9)) AS c,
         CAST(CAST(cost AS VARCHAR) AS DECIMAL(27,9))
           + coalesce(list_sum(list_transform(credits, lambda x: CAST(CAST(x.amount AS VARCHAR) AS DECIMAL(27,9)))), CAST(0 AS DECIMAL(27,9))) AS e,
         lower(cost_type) AS t,
         timezone('America/Los_Angeles', strptime(invoice.month, '%Y%m')) AS starts
  FROM billing_export)
SELECT invoice.month AS invoice_month, billing_account_id AS sub_account, currency,
       CAST(ROUND(coalesce(SUM(c) FILTER (WHERE t = 'regular'), 0), 2) AS DOUBLE) AS usage_cost,
       CAST(ROUND(coalesce(SUM(c) FILTER (WHERE t = 'tax'), 0), 2) AS DOUBLE) AS tax_cost,
       CAST(ROUND(coalesce(SUM(c) FILTER (WHERE t IN ('adjustment', 'rounding_error')), 0), 2) AS DOUBLE) AS adjustment_cost,
       CAST(ROUND(coalesce(SUM(c) FILTER (WHERE t IS NULL OR t NOT IN ('regular', 'tax', 'adjustment', 'rounding_error')), 0), 2) AS DOUBLE) AS error_cost,
       CAST(ROUND(coalesce(SUM(e - c), 0), 2) AS DOUBLE) AS credits,
       CAST(ROUND(coalesce(SUM(e), 0), 2) AS DOUBLE) AS amount_due,
       CAST(ROUND(coalesce(SUM(e) FILTER (WHERE usage_start_time < starts), 0), 2) AS DOUBLE) AS earlier_usage,
       COUNT(*) AS charges
FROM b GROUP BY ALL ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST
