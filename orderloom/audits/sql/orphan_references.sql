-- Ids that were used before their parent came.
WITH children (table_name, column_name, parent_id, batch_no) AS (
    SELECT 'orders', 'customer_id', customer_id, batch_no FROM raw_orders
    UNION ALL SELECT 'order_items', 'order_id', order_id, batch_no FROM raw_order_items
    UNION ALL SELECT 'order_items', 'product_id', product_id, batch_no FROM raw_order_items
    UNION ALL SELECT 'order_items', 'seller_id', seller_id, batch_no FROM raw_order_items
    UNION ALL SELECT 'payments', 'order_id', order_id, batch_no FROM raw_payments
    UNION ALL SELECT 'reviews', 'order_id', order_id, batch_no FROM raw_reviews
), parents AS (
    SELECT table_name[:-2] || '_id' AS column_name, key_id AS parent_id, min(batch_no) AS came
    FROM delivered_rows
    GROUP BY ALL
)
SELECT table_name, column_name, parent_id, count(*) AS orphan_rows,
    min(batch_no) AS first_child_batch, came AS parent_batch
FROM children LEFT JOIN parents USING (column_name, parent_id)
WHERE parent_id IS NOT NULL AND (came IS NULL OR came > batch_no)
GROUP BY ALL
