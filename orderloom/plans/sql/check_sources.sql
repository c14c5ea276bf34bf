WITH nulls AS (
    SELECT 'customers' AS table_name, count(*) - count(COLUMNS('_id$')) FROM raw_customers
    UNION ALL BY NAME SELECT 'orders' AS table_name, count(*) - count(COLUMNS('_id$'))
        FROM raw_orders
    UNION ALL BY NAME SELECT 'order_items' AS table_name, count(*) - count(COLUMNS('^order_'))
        FROM raw_order_items
    UNION ALL BY NAME SELECT 'payments' AS table_name, count(*) - count(COLUMNS('_id$|_sequential'))
        FROM raw_payments
    UNION ALL BY NAME SELECT 'reviews' AS table_name, count(*) - count(COLUMNS('_id$'))
        FROM raw_reviews
    UNION ALL BY NAME SELECT 'products' AS table_name, count(*) - count(COLUMNS('_id$'))
        FROM raw_products
    UNION ALL BY NAME SELECT 'sellers' AS table_name, count(*) - count(COLUMNS('_id$'))
        FROM raw_sellers
    UNION ALL BY NAME SELECT 'products_category' AS table_name, count(*) - count(COLUMNS('_name$'))
        FROM raw_products_category
), ids (table_name, column_name, id) AS (
    SELECT 'customers', 'customer_id', customer_id FROM raw_customers
    UNION ALL SELECT 'orders', 'order_id', order_id FROM raw_orders
    UNION ALL SELECT 'reviews', 'review_id', review_id FROM raw_reviews
    UNION ALL SELECT 'products', 'product_id', product_id FROM raw_products
    UNION ALL SELECT 'sellers', 'seller_id', seller_id FROM raw_sellers
    UNION ALL SELECT 'products_category', 'product_category_name', product_category_name
        FROM raw_products_category
    -- A null for each, so that the test of an empty table is listed too.
    UNION ALL SELECT table_name, column_name, NULL FROM table_columns
        WHERE position = 1 AND table_name NOT IN ('order_items', 'payments')
), results AS (
    SELECT table_name, column_name, 'not_null' AS test, failures
    FROM nulls UNPIVOT (failures FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
    UNION ALL SELECT table_name, column_name, 'unique', count(id) FILTER (copies > 1)
        FROM (SELECT *, count(*) AS copies FROM ids GROUP BY ALL) GROUP BY table_name, column_name
    UNION ALL SELECT 'orders', 'customer_id', 'relationships', count(customer_id)
        FROM raw_orders ANTI JOIN raw_customers USING (customer_id)
    UNION ALL SELECT 'order_items', 'order_id', 'relationships', count(order_id)
        FROM raw_order_items ANTI JOIN raw_orders USING (order_id)
    UNION ALL SELECT 'payments', 'order_id', 'relationships', count(order_id)
        FROM raw_payments ANTI JOIN raw_orders USING (order_id)
    UNION ALL SELECT 'reviews', 'order_id', 'relationships', count(order_id)
        FROM raw_reviews ANTI JOIN raw_orders USING (order_id)
)
SELECT *, failures = 0 AS passed FROM results
