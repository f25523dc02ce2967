-- Usage at the price charged and at the list price in force on its day.
WITH t AS (SELECT sku.id AS sku, CAST(timezone('UTC', export_time) AS DATE) AS day, unnest(list_price.tiered_rates) AS t FROM price_export),
l AS (SELECT sku, day, CAST(CAST(t.start_usage_amount AS VARCHAR) AS DECIMAL(27,9)) AS tier, MAX(CAST(CAST(t.account_currency_amount AS VARCHAR) AS DECIMAL(27,9))) AS list
      FROM t WHERE t.account_currency_amount IS NOT NULL GROUP BY ALL),
b AS (SELECT CAST(timezone('UTC', usage_start_time) AS DATE) AS day, service.description AS service_name, sku.id AS sku_id, price.tier_start_amount AS tier,
             CAST(price.effective_price AS DECIMAL(16,9)) AS price, CAST(CAST(usage.amount_in_pricing_units AS VARCHAR) AS DECIMAL(21,9)) AS quantity
      FROM billing_export WHERE cost_type = 'regular'),
j AS (SELECT b.*, CAST(l.list AS DECIMAL(16,9)) AS list, price IS NOT NULL AND l.list IS NOT NULL AND quantity IS NOT NULL AS priced
      FROM b ASOF LEFT JOIN l ON b.sku_id = l.sku AND b.tier = l.tier AND b.day >= l.day)
SELECT CAST(date_trunc('month', day) AS DATE) AS month, service_name, sku_id, COUNT(*) AS charges, COUNT(*) FILTER (WHERE NOT priced) AS unpriced_charges,
       CAST(ROUND(coalesce(SUM(price * quantity) FILTER (WHERE priced), 0), 2) AS DOUBLE) AS charged_cost,
       CAST(ROUND(coalesce(SUM(list * quantity) FILTER (WHERE priced), 0), 2) AS DOUBLE) AS list_cost,
       COUNT(*) FILTER (WHERE priced AND price > list) AS above_list_charges,
       CAST(ROUND(coalesce(SUM(CAST(price - list AS DECIMAL(16,9)) * quantity) FILTER (WHERE priced AND price > list), 0), 2) AS DOUBLE) AS overpaid
FROM j GROUP BY 1, 2, 3 ORDER BY 1, 2 NULLS FIRST, 3 NULLS FIRST
