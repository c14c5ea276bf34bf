WITH sold AS (
    SELECT *, date_trunc('month', purchased_at)::DATE AS purchase_month
    FROM stg_order_items JOIN stg_orders USING (order_id) LEFT JOIN stg_customers USING (customer_id)
)
SELECT ['month_state', 'month', 'state', 'total'][grouping(purchase_month, state) + 1] AS level,
    purchase_month, state, count(*) AS qty_items, count(DISTINCT order_id) AS qty_orders,
    count(DISTINCT customer_unique_id) AS qty_buyers, sum(price)::DECIMAL(22,2) AS revenue
FROM sold
GROUP BY CUBE (purchase_month, state)
