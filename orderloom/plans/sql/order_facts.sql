SELECT order_id, order_status, date_trunc('month', purchased_at)::DATE AS purchase_month,
    customer_unique_id, state, sold.*,
    (SELECT sum(payment_value) FROM stg_payments p WHERE p.order_id = o.order_id)::DECIMAL(22,2)
        AS paid_total,
    (
        SELECT review_score FROM stg_reviews r WHERE r.order_id = o.order_id
        ORDER BY answered_at DESC NULLS LAST, review_id LIMIT 1
    ) AS review_score
FROM stg_orders o
LEFT JOIN stg_customers USING (customer_id)
JOIN LATERAL (
    SELECT count(*) AS qty_items, count(DISTINCT seller_id) AS qty_sellers,
        sum(price)::DECIMAL(22,2) AS item_total, sum(freight_value)::DECIMAL(22,2) AS freight_total
    FROM stg_order_items line
    WHERE line.order_id = o.order_id
) sold ON true
