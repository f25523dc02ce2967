-- Raw billing rows of the last seven days.
SELECT COUNT(*) AS row_count FROM billing_export
WHERE CAST(timezone('UTC', usage_start_time) AS DATE) >= $AS_OF - 7
