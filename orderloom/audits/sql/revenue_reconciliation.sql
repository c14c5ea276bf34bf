WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id, order_item_id
        ORDER BY batch_no DESC, product_id NULLS FIRST, seller_id NULLS FIRST,
            shipping_limit_date NULLS FIRST, price NULLS FIRST
    ) AS place
    FROM raw_order_items
)
SELECT
    CASE WHEN order_id IS NULL OR order_item_id IS NULL THEN 'null_key'
         WHEN place > 1 THEN 'replaced'
         WHEN NOT EXISTS (FROM raw_orders o WHERE o.order_id = line.order_id) THEN 'unknown_order'
         WHEN NOT EXISTS (FROM raw_sellers s WHERE s.seller_id = line.seller_id)
             THEN 'unknown_seller'
         ELSE 'in_mart'
    END AS outcome,
    count(*) AS delivered_rows,
    coalesce(sum(price), 0)::DECIMAL(22,2) AS revenue
FROM ranked line
GROUP BY outcome
