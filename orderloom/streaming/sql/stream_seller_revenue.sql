SELECT seller_id, count(*) AS qty_items_sold, count(DISTINCT order_id) AS qty_orders,
    coalesce(sum(price), 0)::DECIMAL(22,2) AS total_revenue,
    coalesce(sum(freight_value), 0)::DECIMAL(22,2) AS total_freight
FROM current_order_items
WHERE seller_id IS NOT NULL
GROUP BY seller_id
