-- Contradictions among an order's times and status.
SELECT order_id, 'approval_before_purchase' AS fault,
    date_sub('microsecond', approved_at, purchased_at) / 1e6 AS gap_seconds
FROM stg_orders WHERE approved_at < purchased_at
UNION ALL
SELECT order_id, 'carrier_before_approval',
    date_sub('microsecond', delivered_carrier_at, approved_at) / 1e6
FROM stg_orders WHERE delivered_carrier_at < approved_at
UNION ALL
SELECT order_id, 'delivery_before_carrier',
    date_sub('microsecond', delivered_customer_at, delivered_carrier_at) / 1e6
FROM stg_orders WHERE delivered_customer_at < delivered_carrier_at
UNION ALL
SELECT order_id, if(is_delivered, 'delivered_without_time', 'time_without_delivered'), NULL
FROM stg_orders WHERE coalesce(is_delivered, false) = (delivered_customer_at IS NULL)
