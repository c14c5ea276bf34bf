-- Each key's smallest row of its highest loaded batch.
SELECT DISTINCT ON (order_id, order_item_id) * EXCLUDE (batch_no)
FROM raw_order_items
WHERE batch_no IN (
    SELECT batch_no FROM ingest_all_batches WHERE table_name = 'order_items' AND status = 'loaded'
)
ORDER BY batch_no DESC, COLUMNS(*) NULLS FIRST
