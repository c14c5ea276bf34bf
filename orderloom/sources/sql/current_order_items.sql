-- Each key's smallest row of its highest batch.
SELECT DISTINCT ON (order_id, order_item_id) *
FROM raw_order_items
WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
ORDER BY batch_no DESC, COLUMNS(*) NULLS FIRST
