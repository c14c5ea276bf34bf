-- Each key's smallest row of its highest batch.
SELECT DISTINCT ON (order_id) *
FROM raw_orders
WHERE order_id IS NOT NULL
ORDER BY batch_no DESC, COLUMNS(*) NULLS FIRST
