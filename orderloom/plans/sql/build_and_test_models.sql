WITH tested AS (
    SELECT model, count(*)::INT AS test_count, (count(*) FILTER (NOT passed))::INT AS failed_tests
    FROM (FROM check_staging UNION ALL FROM check_marts)
    GROUP BY model
), models (model, row_count, reads) AS (
    SELECT 'orders_per_customer', count(*), ['stg_customers', 'stg_orders'] FROM orders_per_customer
    UNION ALL SELECT 'delivery_performance', count(*), ['stg_customers', 'stg_orders']
        FROM delivery_performance
    UNION ALL SELECT 'revenue_per_seller', count(*),
            ['stg_order_items', 'stg_orders', 'stg_sellers']
        FROM revenue_per_seller
    UNION ALL SELECT 'stg_customers', count(*), [] FROM stg_customers
    UNION ALL SELECT 'stg_orders', count(*), [] FROM stg_orders
    UNION ALL SELECT 'stg_order_items', count(*), [] FROM stg_order_items
    UNION ALL SELECT 'stg_payments', count(*), [] FROM stg_payments
    UNION ALL SELECT 'stg_reviews', count(*), [] FROM stg_reviews
    UNION ALL SELECT 'stg_products', count(*), [] FROM stg_products
    UNION ALL SELECT 'stg_sellers', count(*), [] FROM stg_sellers
    UNION ALL SELECT 'stg_product_category', count(*), [] FROM stg_product_category
)
SELECT model, if(reads = [], 'staging', 'mart') AS layer, row_count, test_count, failed_tests,
    EXISTS (
        FROM tested upstream
        WHERE upstream.failed_tests > 0 AND list_contains(reads, upstream.model)
    ) AS upstream_failed
FROM models JOIN tested USING (model)
