WITH owned AS (
    SELECT customer_unique_id, customer_id, order_id, order_purchase_timestamp,
        (SELECT count(*) FROM current_order_items i WHERE i.order_id = o.order_id) AS items,
        (SELECT count(*) FROM current_payments p WHERE p.order_id = o.order_id) AS payments,
        (SELECT count(*) FROM current_reviews r WHERE r.order_id = o.order_id) AS reviews
    FROM current_customers LEFT JOIN current_orders o USING (customer_id)
    WHERE customer_unique_id IS NOT NULL
)
SELECT customer_unique_id, max(order_purchase_timestamp) AS last_purchase,
    count(DISTINCT customer_id) AS erased_customers, count(order_id) AS erased_orders,
    sum(items)::BIGINT AS erased_items, sum(payments)::BIGINT AS erased_payments,
    sum(reviews)::BIGINT AS erased_reviews
FROM owned
GROUP BY customer_unique_id
HAVING last_purchase < '2024-07-01'
