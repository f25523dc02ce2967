-- Month-end usage cost projected from the 30-day burn rate against the month's budget.
WITH l AS (SELECT *, CAST(timezone('UTC', ChargePeriodStart) AS DATE) AS day, CAST(date_trunc('month', timezone('UTC', ChargePeriodStart)) AS DATE) AS month FROM gross_ledger), u AS (SELECT * FROM l WHERE ChargeCategory = 'usage'),
daily AS (SELECT day, ROUND(SUM(EffectiveCost), 2) AS c FROM u WHERE day >= $AS_OF - 30 AND day < $AS_OF GROUP BY 1),
burn AS (SELECT AVG(CAST(c AS DOUBLE)) AS burn FROM daily),
mtd AS (SELECT CAST(ROUND(SUM(EffectiveCost), 2) AS DOUBLE) AS mtd FROM u
        WHERE day >= CAST(date_trunc('month', $AS_OF) AS DATE) AND day < $AS_OF),
bud AS (SELECT CAST(monthly_budget AS DOUBLE) AS budget FROM monthly_budgets
        WHERE month = CAST(date_trunc('month', $AS_OF) AS DATE)),
v AS (SELECT burn, mtd, budget, CAST(last_day($AS_OF) - $AS_OF + 1 AS INTEGER) AS rem
      FROM burn, mtd LEFT JOIN bud ON true)
SELECT 'Current Month Forecast' AS metric, CAST(ROUND(CAST(CAST(burn AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS avg_daily_burn_rate, rem AS days_remaining,
       mtd AS month_to_date_spend, CAST(ROUND(CAST(CAST(burn * rem AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS forecasted_remaining_spend,
       CAST(ROUND(CAST(CAST(mtd + burn * rem AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS forecasted_month_end_total, budget AS monthly_budget,
       CAST(ROUND(CAST(CAST(budget - (mtd + burn * rem) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS projected_variance,
       CAST(CASE WHEN mtd + burn * rem > budget THEN floor((budget - mtd) / NULLIF(burn, 0)) ELSE rem END AS BIGINT)
         AS days_until_budget_exhausted
FROM v
