SELECT * EXCLUDE (batch_no) RENAME (shipping_limit_date AS shipping_limit_at)
FROM current_order_items
