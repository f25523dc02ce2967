-- One row per SKU and price tier of the snapshot exported on the price date.
SELECT p.sku.id AS sku_id,
       CAST(CAST(p.r.start_usage_amount AS VARCHAR) AS DECIMAL(27,9)) AS start_usage_amount,
       CAST(CAST(p.r.account_currency_amount AS VARCHAR) AS DECIMAL(27,9)) AS account_currency_amount,
       p.product_taxonomy
FROM (SELECT sku, product_taxonomy, unnest(list_price.tiered_rates) AS r FROM price_export
      WHERE CAST(timezone('UTC', export_time) AS DATE) = $PRICE_DATE) p
