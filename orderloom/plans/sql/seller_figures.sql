-- The seller mart of each route, from its fully joined lines. Rounding is in whole numbers.
WITH joined AS (
    SELECT 'typed' AS route, seller_id, city, state, order_id, order_item_id::VARCHAR AS item,
        price, freight_value, is_delivered,
        date_sub('microsecond', purchased_at, delivered_customer_at) AS span
    FROM stg_order_items JOIN stg_orders USING (order_id) JOIN stg_sellers USING (seller_id)
    UNION ALL SELECT 'csv', * FROM loaded_csv_lines
    UNION ALL SELECT 'text', * FROM text_lines
)
SELECT route, seller_id, city, state, count(DISTINCT order_id) AS qty_orders,
    count(item) AS qty_items_sold,
    sum(price)::DECIMAL(22,2) AS total_revenue,
    (sign(sum(price)) * (((200 * abs(sum(price)))::HUGEINT // count(price) + 1) // 2)::BIGINT
        * 0.01)::DECIMAL(12,2) AS avg_ticket,
    sum(freight_value)::DECIMAL(22,2) AS total_freight,
    (((2000 * count(*) FILTER (is_delivered) // qty_orders + 1) // 2) * 0.1)::DECIMAL(12,1)
        AS pct_delivered,
    coalesce(
        (sign(sum(span)) * ((abs(sum(span)) // count(span) + 4320000000) // 8640000000))::BIGINT
            * 0.1,
        0
    )::DECIMAL(12,1) AS avg_days_to_deliver
FROM joined
GROUP BY route, seller_id, city, state
