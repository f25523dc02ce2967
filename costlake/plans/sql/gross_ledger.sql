-- The 44-column cost ledger (billed cost before credits) from the raw exports.
-- Doubles become money through their shortest decimal text, as Spark casts them.
WITH tiers AS (
  SELECT p.sku.id AS sku_id,
         CAST(CAST(r.start_usage_amount AS VARCHAR) AS DECIMAL(27,9)) AS start_usage_amount,
         CAST(CAST(r.account_currency_amount AS VARCHAR) AS DECIMAL(27,9)) AS account_currency_amount,
         p.product_taxonomy
  FROM (SELECT sku, product_taxonomy, unnest(list_price.tiered_rates) AS r
        FROM price_export
        WHERE CAST(timezone('UTC', export_time) AS DATE) = $PRICE_DATE) p
),
b AS (
  SELECT *,
         list_filter(coalesce(credits, []), lambda c: c.type IN ('COMMITTED_USAGE_DISCOUNT', 'COMMITTED_USAGE_DISCOUNT_DOLLAR_BASE'))[1] AS cud,
         coalesce(list_sum(list_transform(credits, lambda c: CAST(CAST(c.amount AS VARCHAR) AS DECIMAL(27,9)))), CAST(0 AS DECIMAL(27,9))) AS credit_sum,
         CAST(strptime(invoice.month, '%Y%m') AS DATE) AS inv_first
  FROM billing_export
)
SELECT
  b.location.zone AS AvailabilityZone,
  CAST(CAST(b.cost AS VARCHAR) AS DECIMAL(27,9)) AS BilledCost,
  '$ACCOUNT_ID' AS BillingAccountId,
  b.currency AS BillingCurrency,
  timezone('America/Los_Angeles', CAST(b.inv_first AS TIMESTAMP)) AS BillingPeriodStart,
  timezone('America/Los_Angeles', CAST(last_day(b.inv_first) AS TIMESTAMP)) AS BillingPeriodEnd,
  CASE lower(b.cost_type) WHEN 'regular' THEN 'usage' WHEN 'tax' THEN 'tax'
       WHEN 'rounding_error' THEN 'adjustment' WHEN 'adjustment' THEN 'adjustment' ELSE 'error' END AS ChargeCategory,
  CASE WHEN coalesce(b.adjustment_info.id, b.adjustment_info.description, b.adjustment_info.type, b.adjustment_info.mode) IS NOT NULL
       THEN 'correction' END AS ChargeClass,
  b.sku.description AS ChargeDescription,
  b.usage_start_time AS ChargePeriodStart,
  b.usage_end_time AS ChargePeriodEnd,
  CASE b.cud.type WHEN 'COMMITTED_USAGE_DISCOUNT_DOLLAR_BASE' THEN 'Spend' WHEN 'COMMITTED_USAGE_DISCOUNT' THEN 'Usage' END
    AS CommitmentDiscountCategory,
  b.subscription.instance_id AS CommitmentDiscountId,
  b.cud.full_name AS CommitmentDiscountName,
  CASE WHEN b.cost_type = 'regular' THEN CAST(CAST(b.usage.amount AS VARCHAR) AS DECIMAL(38,9)) END AS ConsumedQuantity,
  CASE WHEN b.cost_type = 'regular' THEN b.usage.unit END AS ConsumedUnit,
  CAST(CAST(b.cost AS VARCHAR) AS DECIMAL(27,9)) AS ContractedCost,
  CAST(b.price.effective_price AS DECIMAL(27,9)) AS ContractedUnitPrice,
  CAST(CAST(CAST(b.cost AS VARCHAR) AS DECIMAL(27,9)) + b.credit_sum AS DECIMAL(27,9)) AS EffectiveCost,
  CAST(CAST(b.cost_at_list AS VARCHAR) AS DECIMAL(27,9)) AS ListCost,
  CASE WHEN b.cost_type = 'regular' THEN t.account_currency_amount END AS ListUnitPrice,
  CASE WHEN b.cost_type = 'regular' THEN
    CASE WHEN starts_with(lower(b.sku.description), 'commitment') OR b.cud IS NOT NULL THEN 'committed' ELSE 'standard' END
  END AS PricingCategory,
  CASE WHEN b.cost_type = 'regular' THEN CAST(b.price.pricing_unit_quantity AS DECIMAL(27,9)) END AS PricingQuantity,
  CASE WHEN b.cost_type = 'regular' THEN b.price.unit END AS PricingUnit,
  '$PROVIDER' AS ProviderName,
  CASE WHEN b.transaction_type = 'FIRST_PARTY' THEN '$PROVIDER' ELSE b.seller_name END AS PublisherName,
  b.location.region AS RegionId,
  rc.region_name AS RegionName,
  b.resource.global_name AS ResourceId,
  b.resource.name AS ResourceName,
  CASE WHEN starts_with(b.resource.global_name, '//') THEN
    regexp_replace(b.resource.global_name,
      '(//)|($API_DOMAIN/)|(projects/[^/]+/)|(project_commitments/[^/]+/)|(locations/[^/]+/)|(regions/[^/]+/)|(zones/[^/]+/)|(global/)|(/[^/]+)',
      '', 'g')
  END AS ResourceType,
  t.product_taxonomy AS ServiceCategory,
  b.service.description AS ServiceName,
  CASE WHEN b.cost_type = 'regular' THEN b.sku.id END AS SkuId,
  CASE WHEN b.cost_type = 'regular' THEN
    'Billing Account ID:' || b.billing_account_id || ', SKU ID: ' || b.sku.id || ', Price Tier Start Amount: ' ||
    regexp_replace(regexp_replace(CAST(b.price.tier_start_amount AS VARCHAR), '0+$', ''), '\.$', '')
  END AS SkuPriceId,
  b.billing_account_id AS SubAccountId,
  list_concat(
    coalesce(list_transform(b.labels, lambda x: {'key': x.key, 'value': x.value, 'x_type': 'label', 'x_inherited': false, 'x_namespace': 'n/a'}), []),
    coalesce(list_transform(b.system_labels, lambda x: {'key': x.key, 'value': x.value, 'x_type': 'system_label', 'x_inherited': false, 'x_namespace': 'n/a'}), []),
    coalesce(list_transform(b.project.labels, lambda x: {'key': x.key, 'value': x.value, 'x_type': 'project_label', 'x_inherited': true, 'x_namespace': 'n/a'}), []),
    coalesce(list_transform(b.tags, lambda x: {'key': x.key, 'value': x.value, 'x_type': 'tag', 'x_inherited': x.inherited, 'x_namespace': x.namespace}), [])
  ) AS Tags,
  coalesce(list_transform(b.credits, lambda c: {'Name': c.name, 'Amount': CAST(CAST(c.amount AS VARCHAR) AS DECIMAL(27,9)), 'FullName': c.full_name, 'Id': c.id, 'Type': c.type}), [])
    AS x_Credits,
  b.cost_type AS x_CostType,
  CAST(CAST(b.currency_conversion_rate AS VARCHAR) AS DECIMAL(27,9)) AS x_CurrencyConversionRate,
  b.export_time AS x_ExportTime,
  b.location.location AS x_Location,
  {'id': b.project.id, 'number': b.project.number, 'name': b.project.name,
   'ancestry_numbers': b.project.ancestry_numbers, 'ancestors': b.project.ancestors} AS x_Project,
  b.service.id AS x_ServiceId
FROM b
LEFT JOIN tiers t ON b.sku.id = t.sku_id AND b.price.tier_start_amount = t.start_usage_amount
LEFT JOIN region_catalog rc ON b.location.region = rc.region_id
