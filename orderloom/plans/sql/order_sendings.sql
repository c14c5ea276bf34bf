-- Each order's smallest row in each batch.
SELECT DISTINCT ON (order_id, batch_no) *
FROM raw_orders
WHERE order_id IS NOT NULL
ORDER BY COLUMNS(*) NULLS FIRST
