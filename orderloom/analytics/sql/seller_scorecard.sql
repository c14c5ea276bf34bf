WITH shipments AS (
    SELECT order_id, seller_id, min(shipping_limit_at) AS deadline
    FROM stg_order_items JOIN stg_sellers USING (seller_id)
    GROUP BY ALL
)
SELECT seller_id, count(DISTINCT order_id) AS qty_orders,
    count(DISTINCT order_id) FILTER (is_delivered) / qty_orders AS delivered_share,
    count(DISTINCT order_id) FILTER (delivered_carrier_at > deadline) AS late_handovers,
    count(DISTINCT order_id) FILTER (delivered_customer_at > estimated_delivery_at)
        AS late_deliveries,
    count(review_score) AS qty_reviews, avg(review_score) AS avg_review_score
FROM shipments
JOIN stg_orders USING (order_id)
LEFT JOIN (FROM stg_reviews WHERE review_score BETWEEN 1 AND 5) USING (order_id)
GROUP BY seller_id
