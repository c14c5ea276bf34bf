-- Each key's smallest row of its highest loaded batch.
SELECT DISTINCT ON (seller_id) * EXCLUDE (batch_no)
FROM raw_sellers
WHERE batch_no IN (
    SELECT batch_no FROM ingest_all_batches WHERE table_name = 'sellers' AND status = 'loaded'
)
ORDER BY batch_no DESC, COLUMNS(*) NULLS FIRST
