WITH missing (child_table, child_column, parent_table, parent_column, failures, missing_values) AS (
    SELECT 'stg_products', 'category_name', 'products_category', 'product_category_name',
        count(category_name), count(DISTINCT category_name)
    FROM stg_products ANTI JOIN current_products_category ON category_name = product_category_name
    UNION ALL
    SELECT 'stg_product_category', 'category_name', 'products', 'product_category_name',
        count(category_name), count(DISTINCT category_name)
    FROM stg_product_category ANTI JOIN current_products ON category_name = product_category_name
    UNION ALL
    SELECT 'sellers', 'seller_zip_code_prefix', 'stg_customers', 'zip_code',
        count(seller_zip_code_prefix), count(DISTINCT seller_zip_code_prefix)
    FROM current_sellers ANTI JOIN stg_customers ON seller_zip_code_prefix = zip_code
    UNION ALL
    SELECT 'customers', 'customer_state', 'sellers', 'seller_state',
        count(customer_state), count(DISTINCT customer_state)
    FROM current_customers ANTI JOIN current_sellers ON customer_state = seller_state
    UNION ALL
    SELECT 'delivery_performance', 'state', 'customers', 'customer_state',
        count(state), count(DISTINCT state)
    FROM delivery_performance ANTI JOIN current_customers ON state = customer_state
)
SELECT *, failures = 0 AS passed FROM missing
