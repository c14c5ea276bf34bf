WITH customer_keys AS (
    SELECT customer_id, row_number() OVER (ORDER BY min(batch_no), customer_id) AS customer_key
    FROM raw_customers WHERE customer_id IS NOT NULL GROUP BY customer_id
), product_keys AS (
    SELECT product_id, row_number() OVER (ORDER BY min(batch_no), product_id) AS product_key
    FROM raw_products WHERE product_id IS NOT NULL GROUP BY product_id
), seller_keys AS (
    SELECT seller_id, row_number() OVER (ORDER BY min(batch_no), seller_id) AS seller_key
    FROM raw_sellers WHERE seller_id IS NOT NULL GROUP BY seller_id
)
SELECT order_id, order_item_id, coalesce(customer_key, 0) AS customer_key,
    coalesce(product_key, 0) AS product_key, coalesce(seller_key, 0) AS seller_key,
    coalesce(strftime(order_purchase_timestamp, '%Y%m%d')::INT, 0) AS date_key, price, freight_value
FROM current_order_items
LEFT JOIN current_orders USING (order_id)
LEFT JOIN customer_keys USING (customer_id)
LEFT JOIN product_keys USING (product_id)
LEFT JOIN seller_keys USING (seller_id)
