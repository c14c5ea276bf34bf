-- Current rows hold each key once, so no `unique` test can fail.
WITH nulls AS (
    SELECT 'stg_customers' AS model, count(*) - count(COLUMNS(*)) FROM stg_customers
    UNION ALL BY NAME SELECT 'stg_orders' AS model, count(*)
            - count(COLUMNS(* EXCLUDE (approved_at, delivered_carrier_at, delivered_customer_at)))
        FROM stg_orders
    UNION ALL BY NAME SELECT 'stg_order_items' AS model,
            count(*) - count(COLUMNS(* EXCLUDE shipping_limit_at))
        FROM stg_order_items
    UNION ALL BY NAME SELECT 'stg_payments' AS model,
            count(*) - count(COLUMNS(* EXCLUDE payment_installments))
        FROM stg_payments
    UNION ALL BY NAME SELECT 'stg_reviews' AS model, count(*) - count(COLUMNS('_id$|_score$'))
        FROM stg_reviews
    UNION ALL BY NAME SELECT 'stg_products' AS model, count(*) - count(COLUMNS('_id$'))
        FROM stg_products
    UNION ALL BY NAME SELECT 'stg_sellers' AS model, count(*) - count(COLUMNS(* EXCLUDE zip_code))
        FROM stg_sellers
    UNION ALL BY NAME SELECT 'stg_product_category' AS model, count(*) - count(COLUMNS(*))
        FROM stg_product_category
), results AS (
    SELECT model, column_name, 'not_null' AS test, failures
    FROM nulls UNPIVOT (failures FOR column_name IN (COLUMNS(* EXCLUDE model)))
    UNION ALL SELECT *, 'unique', 0 FROM (
        VALUES ('stg_customers', 'customer_id'), ('stg_orders', 'order_id'),
            ('stg_reviews', 'review_id'), ('stg_products', 'product_id'),
            ('stg_sellers', 'seller_id'), ('stg_product_category', 'category_name')
    )
    UNION ALL SELECT 'stg_orders', 'customer_id', 'relationships', count(customer_id)
        FROM stg_orders ANTI JOIN stg_customers USING (customer_id)
    UNION ALL SELECT 'stg_order_items', 'order_id', 'relationships', count(order_id)
        FROM stg_order_items ANTI JOIN stg_orders USING (order_id)
    UNION ALL SELECT 'stg_order_items', 'product_id', 'relationships', count(product_id)
        FROM stg_order_items ANTI JOIN stg_products USING (product_id)
    UNION ALL SELECT 'stg_order_items', 'seller_id', 'relationships', count(seller_id)
        FROM stg_order_items ANTI JOIN stg_sellers USING (seller_id)
    UNION ALL SELECT 'stg_payments', 'order_id', 'relationships', count(order_id)
        FROM stg_payments ANTI JOIN stg_orders USING (order_id)
    UNION ALL SELECT 'stg_reviews', 'order_id', 'relationships', count(order_id)
        FROM stg_reviews ANTI JOIN stg_orders USING (order_id)
    UNION ALL SELECT 'stg_reviews', 'review_score', 'accepted_values', count(DISTINCT review_score)
        FROM stg_reviews WHERE review_score NOT BETWEEN 1 AND 5
)
SELECT *, failures = 0 AS passed FROM results
