SELECT coalesce(category_name_english, category_name) AS category,
    count(DISTINCT order_id) AS qty_orders, count(DISTINCT seller_id) AS qty_sellers,
    count(*) AS qty_items_sold, sum(price)::DECIMAL(22,2) AS total_revenue,
    sum(freight_value)::DECIMAL(22,2) AS total_freight,
    (sign(sum(price)) * (((200 * abs(sum(price)))::HUGEINT // count(price) + 1) // 2)::BIGINT
        * 0.01)::DECIMAL(12,2) AS avg_ticket
FROM stg_order_items
LEFT JOIN stg_products USING (product_id)
LEFT JOIN stg_product_category USING (category_name)
GROUP BY category
