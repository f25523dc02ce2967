-- Yesterday's twenty largest charges above one in effective cost.
WITH l AS (SELECT *, CAST(timezone('UTC', ChargePeriodStart) AS DATE) AS day, CAST(date_trunc('month', timezone('UTC', ChargePeriodStart)) AS DATE) AS month FROM gross_ledger),
p AS (SELECT day AS usage_date, ServiceName, ChargeDescription, RegionName,
             CAST(ROUND(ConsumedQuantity, 2) AS DOUBLE) AS consumed_qty, ConsumedUnit,
             CAST(ROUND(EffectiveCost, 4) AS DOUBLE) AS effective_cost, CAST(ROUND(BilledCost, 4) AS DOUBLE) AS billed_cost,
             ChargeCategory, PricingCategory, EffectiveCost AS e
      FROM l WHERE day = $AS_OF - 1 AND EffectiveCost > 1)
SELECT usage_date, ServiceName, ChargeDescription, RegionName, consumed_qty, ConsumedUnit, effective_cost,
       billed_cost, ChargeCategory, PricingCategory
FROM p ORDER BY e DESC NULLS LAST, usage_date ASC NULLS FIRST, ServiceName ASC NULLS FIRST,
         ChargeDescription ASC NULLS FIRST, RegionName ASC NULLS FIRST, consumed_qty ASC NULLS FIRST,
         ConsumedUnit ASC NULLS FIRST, effective_cost ASC NULLS FIRST, billed_cost ASC NULLS FIRST,
         ChargeCategory ASC NULLS FIRST, PricingCategory ASC NULLS FIRST
LIMIT 20
