-- Yesterday's ledger rows.
WITH l AS (SELECT *, CAST(timezone('UTC', ChargePeriodStart) AS DATE) AS day, CAST(date_trunc('month', timezone('UTC', ChargePeriodStart)) AS DATE) AS month FROM gross_ledger)
SELECT COUNT(*) AS total_rows FROM l WHERE day = $AS_OF - 1
