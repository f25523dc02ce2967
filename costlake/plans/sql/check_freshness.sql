-- Latest charge day and export time, lag behind the run date and rows of the last 30 days.
WITH l AS (SELECT *, CAST(timezone('UTC', ChargePeriodStart) AS DATE) AS day, CAST(date_trunc('month', timezone('UTC', ChargePeriodStart)) AS DATE) AS month FROM gross_ledger)
SELECT MAX(day) AS latest_usage_date, MAX(timezone('UTC', x_ExportTime)) AS latest_export_time,
       CAST($AS_OF - MAX(day) AS INTEGER) AS days_lag, COUNT(*) AS total_rows_last_30_days
FROM l WHERE day >= $AS_OF - 30
