-- Quarterly usage cost for the past year and a run-rate forecast of the current quarter.
WITH l AS (SELECT *, CAST(timezone('UTC', ChargePeriodStart) AS DATE) AS day, CAST(date_trunc('month', timezone('UTC', ChargePeriodStart)) AS DATE) AS month FROM gross_ledger), u AS (SELECT * FROM l WHERE ChargeCategory = 'usage'),
q AS (SELECT *, CAST(date_trunc('quarter', day) AS DATE) AS qs FROM u
      WHERE day >= CAST(date_trunc('quarter', $AS_OF) - INTERVAL 12 MONTH AS DATE)),
g AS (SELECT qs, ROUND(SUM(EffectiveCost), 2) AS qc,
             ROUND(SUM(EffectiveCost) FILTER (WHERE day < $AS_OF), 2) AS t,
             COUNT(DISTINCT day) FILTER (WHERE day < $AS_OF) AS n
      FROM q GROUP BY 1),
c AS (SELECT qs, CAST(qc AS DOUBLE) AS qc, qs = CAST(date_trunc('quarter', $AS_OF) AS DATE) AS cur,
             CAST(t AS DOUBLE) AS t, n,
             CAST(CAST(qs + INTERVAL 3 MONTH AS DATE) - qs AS DOUBLE) AS days_q FROM g),
f AS (SELECT *, CASE WHEN cur THEN t / NULLIF(n, 0) * days_q ELSE qc END AS fc,
             LAG(qc) OVER (ORDER BY qs) AS prev FROM c)
SELECT 'Q' || quarter(qs) || ' ' || year(qs) AS quarter, qs AS quarter_start,
       CASE WHEN cur THEN 'Current (In Progress)' ELSE 'Historical' END AS quarter_status,
       CASE WHEN cur THEN coalesce(t, qc) ELSE qc END AS actual_cost,
       CAST(ROUND(CAST(CAST(fc AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS forecasted_quarterly_cost,
       CASE WHEN cur THEN CAST(ROUND(CAST(CAST(100.0 * n / days_q AS VARCHAR) AS DECIMAL(38,20)), 1) AS DOUBLE) ELSE 100.0 END AS percent_complete,
       prev AS previous_quarter_cost, CAST(ROUND(CAST(CAST(fc - prev AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS qoq_change,
       CAST(ROUND(CAST(CAST(100.0 * (fc - prev) / NULLIF(prev, 0) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS qoq_change_pct
FROM f ORDER BY qs DESC
