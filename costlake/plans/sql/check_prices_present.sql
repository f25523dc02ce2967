-- Price rows exported on the snapshot date.
SELECT COUNT(*) AS row_count FROM price_export
WHERE CAST(timezone('UTC', export_time) AS DATE) = $PRICE_DATE
