-- Six monthly forecasts from last year's same month grown by the recent monthly growth rate.
WITH l AS (SELECT *, CAST(timezone('UTC', ChargePeriodStart) AS DATE) AS day, CAST(date_trunc('month', timezone('UTC', ChargePeriodStart)) AS DATE) AS month FROM gross_ledger), u AS (SELECT * FROM l WHERE ChargeCategory = 'usage'),
mc AS (SELECT month, ROUND(SUM(EffectiveCost), 2) AS c FROM u
       WHERE day >= CAST($AS_OF - INTERVAL 24 MONTH AS DATE) GROUP BY 1),
stats AS (SELECT month(month) AS mn, AVG(CAST(c AS DOUBLE)) AS a, STDDEV_SAMP(CAST(c AS DOUBLE)) AS s,
                 SUM(CAST(c * 100 AS HUGEINT)) AS s100, CAST(COUNT(*) AS HUGEINT) AS n FROM mc GROUP BY 1),
gr AS (SELECT AVG(CAST(cur.c - prev.c AS DOUBLE) / CAST(prev.c AS DOUBLE)) AS g
       FROM mc cur JOIN mc prev ON prev.month = CAST(cur.month - INTERVAL 1 MONTH AS DATE)
       WHERE cur.month >= CAST($AS_OF - INTERVAL 6 MONTH AS DATE) AND prev.c <> 0),
ks AS (SELECT k, CAST(date_trunc('month', $AS_OF) + k * INTERVAL 1 MONTH AS DATE) AS fm FROM range(1, 7) r(k)),
last_year AS (SELECT month(month) AS mn, CAST(c AS DOUBLE) AS c FROM mc
              WHERE year(month) = year(CAST($AS_OF - INTERVAL 12 MONTH AS DATE)))
SELECT ks.fm AS forecast_month, CAST(month(ks.fm) AS INTEGER) AS month_number,
       CAST(ROUND(CAST(CAST(coalesce(ly.c, st.a) * pow(1 + gr.g, ks.k) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS forecasted_cost,
       CAST(sign(st.s100) * ((abs(st.s100) * 2 + st.n) // (2 * st.n)) AS DOUBLE) / 100 AS historical_avg_for_month, CAST(ROUND(CAST(CAST(st.s AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS historical_stddev
FROM ks JOIN stats st ON st.mn = month(ks.fm) LEFT JOIN last_year ly ON ly.mn = month(ks.fm) CROSS JOIN gr
ORDER BY 1
