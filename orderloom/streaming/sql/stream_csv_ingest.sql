SELECT DISTINCT ON (order_id) * EXCLUDE (batch_no), batch_no
FROM csv_orders
WHERE order_id IS NOT NULL
ORDER BY batch_no DESC, COLUMNS(*) NULLS FIRST
