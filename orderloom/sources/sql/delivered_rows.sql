-- The rows of all eight typed deliveries in one shape. `place` orders a table's distinct rows.
-- A null becomes an empty list there, which sorts first.
SELECT 'customers' AS table_name, batch_no, customer_id AS key_id, NULL::INT AS key_no,
    NULL AS parent_id, customer_id IS NULL AS null_key,
    coalesce(length(customer_state) > 2, false) AS long_state,
    dense_rank() OVER (ORDER BY row(UNPACK(list_distinct([COLUMNS(* EXCLUDE batch_no)])))) AS place
FROM raw_customers
UNION ALL
SELECT 'sellers', batch_no, seller_id, NULL, NULL,
    seller_id IS NULL, coalesce(length(seller_state) > 2, false),
    dense_rank() OVER (ORDER BY row(UNPACK(list_distinct([COLUMNS(* EXCLUDE batch_no)]))))
FROM raw_sellers
UNION ALL
SELECT 'products', batch_no, product_id, NULL, NULL,
    product_id IS NULL, false,
    dense_rank() OVER (ORDER BY row(UNPACK(list_distinct([COLUMNS(* EXCLUDE batch_no)]))))
FROM raw_products
UNION ALL
SELECT 'products_category', batch_no, product_category_name, NULL, NULL,
    product_category_name IS NULL, false,
    dense_rank() OVER (ORDER BY row(UNPACK(list_distinct([COLUMNS(* EXCLUDE batch_no)]))))
FROM raw_products_category
UNION ALL
SELECT 'orders', batch_no, order_id, NULL, customer_id,
    order_id IS NULL, false,
    dense_rank() OVER (ORDER BY row(UNPACK(list_distinct([COLUMNS(* EXCLUDE batch_no)]))))
FROM raw_orders
UNION ALL
SELECT 'order_items', batch_no, order_id, order_item_id, order_id,
    order_id IS NULL OR order_item_id IS NULL, false,
    dense_rank() OVER (ORDER BY row(UNPACK(list_distinct([COLUMNS(* EXCLUDE batch_no)]))))
FROM raw_order_items
UNION ALL
SELECT 'payments', batch_no, order_id, payment_sequential, order_id,
    order_id IS NULL OR payment_sequential IS NULL, false,
    dense_rank() OVER (ORDER BY row(UNPACK(list_distinct([COLUMNS(* EXCLUDE batch_no)]))))
FROM raw_payments
UNION ALL
SELECT 'reviews', batch_no, review_id, NULL, order_id,
    review_id IS NULL, false,
    dense_rank() OVER (ORDER BY row(UNPACK(list_distinct([COLUMNS(* EXCLUDE batch_no)]))))
FROM raw_reviews
