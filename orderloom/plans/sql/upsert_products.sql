-- Each key's smallest row of its highest loaded batch.
SELECT DISTINCT ON (product_id) * EXCLUDE (batch_no)
FROM raw_products
WHERE batch_no IN (
    SELECT batch_no FROM ingest_all_batches WHERE table_name = 'products' AND status = 'loaded'
)
ORDER BY batch_no DESC, COLUMNS(*) NULLS FIRST
