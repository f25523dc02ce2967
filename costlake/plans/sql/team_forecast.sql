-- Next month and quarter of usage cost per team or cost tag value, with a spread band.
WITH l AS (SELECT *, CAST(timezone('UTC', ChargePeriodStart) AS DATE) AS day, CAST(date_trunc('month', timezone('UTC', ChargePeriodStart)) AS DATE) AS month FROM gross_ledger), u AS (SELECT * FROM l WHERE ChargeCategory = 'usage'),
t AS (SELECT day, EffectiveCost, unnest(list_filter(Tags, lambda x: x.key IN ('team', 'department', 'project', 'cost-center'))) AS tag
      FROM u WHERE day >= $AS_OF - 90 AND day < $AS_OF),
y AS (SELECT tag.key AS tag_key, tag.value AS team_name, day, CAST(ROUND(SUM(EffectiveCost), 2) AS DOUBLE) AS y,
             CAST(day - ($AS_OF - 90) AS DOUBLE) AS x
      FROM t GROUP BY 1, 2, 3),
s AS (SELECT tag_key, team_name, AVG(y) AS m, STDDEV_SAMP(y) AS sd, SUM(x * y) / NULLIF(SUM(x * x), 0) AS g,
             COUNT(*) AS n FROM y GROUP BY 1, 2)
SELECT tag_key, team_name, CAST(ROUND(CAST(CAST(m AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS current_avg_daily_cost, CAST(ROUND(CAST(CAST(g AS VARCHAR) AS DECIMAL(38,20)), 4) AS DOUBLE) AS daily_growth_rate,
       CAST(ROUND(CAST(CAST((m + 30 * g) * 30 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS forecast_next_month, CAST(ROUND(CAST(CAST((m + 90 * g) * 90 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS forecast_next_quarter,
       CAST(ROUND(CAST(CAST((m - sd) * 30 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS next_month_low_estimate, CAST(ROUND(CAST(CAST((m + sd) * 30 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS next_month_high_estimate,
       n AS days_of_data
FROM s WHERE n >= 30 AND m > 1 ORDER BY forecast_next_quarter DESC
