-- Each key's smallest row of its highest loaded batch.
SELECT DISTINCT ON (product_category_name) * EXCLUDE (batch_no)
FROM raw_products_category
WHERE batch_no IN (
    SELECT batch_no FROM ingest_all_batches
    WHERE table_name = 'products_category' AND status = 'loaded'
)
ORDER BY batch_no DESC, COLUMNS(*) NULLS FIRST
