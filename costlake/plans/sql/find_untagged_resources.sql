-- Preset: The 50 costliest resource groups whose resource-days carry no ownership tag, last 7 days.
WITH l AS (SELECT *, CAST(timezone('UTC', ChargePeriodStart) AS DATE) AS day, CAST(date_trunc('month', timezone('UTC', ChargePeriodStart)) AS DATE) AS month FROM gross_ledger),
w AS (SELECT * FROM l WHERE ResourceId IS NOT NULL AND day >= $AS_OF - 7),
tagged AS (SELECT DISTINCT ResourceId, day FROM w
           WHERE len(list_filter(Tags, lambda x: x.key IN ('environment', 'team', 'cost-center'))) > 0),
x AS (SELECT w.* FROM w ANTI JOIN tagged t ON w.ResourceId = t.ResourceId AND w.day = t.day
      WHERE w.ChargeCategory = 'usage')
SELECT ServiceName, ResourceType, ResourceId, ResourceName, RegionName,
       CAST(ROUND(SUM(EffectiveCost), 2) AS DOUBLE) AS untagged_cost, COUNT(DISTINCT day) AS days_active
FROM x GROUP BY 1, 2, 3, 4, 5
ORDER BY SUM(EffectiveCost) DESC NULLS LAST, ResourceId ASC NULLS FIRST, ServiceName ASC NULLS FIRST,
         ResourceType ASC NULLS FIRST, ResourceName ASC NULLS FIRST, RegionName ASC NULLS FIRST
LIMIT 50
