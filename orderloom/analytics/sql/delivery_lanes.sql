WITH trips AS (
    SELECT DISTINCT order_id, s.state AS seller_state, c.state AS customer_state,
        date_sub('microsecond', purchased_at, delivered_customer_at) / 86400e6 AS days,
        delivered_customer_at <= estimated_delivery_at AS on_time
    FROM stg_orders
    JOIN stg_customers c USING (customer_id)
    JOIN stg_order_items USING (order_id)
    JOIN stg_sellers s USING (seller_id)
    WHERE is_delivered AND days IS NOT NULL
)
SELECT seller_state, customer_state, count(*) AS qty_orders,
    quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.9) AS p90_days,
    count(*) FILTER (on_time) / count(*) AS on_time_share
FROM trips
GROUP BY ALL
