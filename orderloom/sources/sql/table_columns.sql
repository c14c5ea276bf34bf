-- The columns of the eight tables, as the typed deliveries have them.
SELECT DISTINCT substr(table_name, 5) AS table_name, column_name, data_type,
    ordinal_position::INT AS position,
    ordinal_position = 1 OR column_name IN ('order_item_id', 'payment_sequential') AS is_key,
    column_name IN ('customer_state', 'seller_state') AS is_state,
    CASE WHEN table_name = 'raw_orders' AND column_name = 'customer_id' THEN 'customers'
         WHEN table_name != 'raw_orders' AND column_name = 'order_id' THEN 'orders'
    END AS parent_table
FROM information_schema.columns
WHERE starts_with(table_name, 'raw_') AND column_name != 'batch_no'
