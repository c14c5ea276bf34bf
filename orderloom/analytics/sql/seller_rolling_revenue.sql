WITH daily AS (
    SELECT seller_id, purchased_at::DATE AS purchase_date,
        coalesce(sum(price), 0)::DECIMAL(22,2) AS revenue, count(DISTINCT order_id) AS qty_orders
    FROM stg_order_items JOIN stg_orders USING (order_id)
    WHERE seller_id IS NOT NULL AND purchased_at IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    (sum(revenue) OVER (by_day RANGE INTERVAL 6 DAYS PRECEDING))::DECIMAL(22,2) AS revenue_7d,
    (sum(revenue) OVER (by_day RANGE INTERVAL 29 DAYS PRECEDING))::DECIMAL(22,2) AS revenue_30d,
    (purchase_date - lag(purchase_date) OVER by_day)::INT AS days_since_last_sale
FROM daily
WINDOW by_day AS (PARTITION BY seller_id ORDER BY purchase_date)
