SELECT earlier.order_status AS from_status, later.order_status AS to_status,
    count(*) AS transitions, count(DISTINCT later.order_id) AS qty_orders,
    count(earlier.order_delivered_customer_date)
        FILTER (later.order_delivered_customer_date IS NULL) AS lost_delivery_times
FROM order_sendings later
ASOF JOIN order_sendings earlier
    ON later.order_id = earlier.order_id AND later.batch_no > earlier.batch_no
WHERE earlier.order_status IS DISTINCT FROM later.order_status
GROUP BY ALL
