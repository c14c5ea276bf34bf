WITH sold AS (
    SELECT category_name, product_id, coalesce(sum(price), 0)::DECIMAL(22,2) AS revenue,
        count(*) AS qty_items
    FROM stg_order_items JOIN stg_products USING (product_id)
    GROUP BY ALL
)
SELECT category_name,
    (row_number() OVER (PARTITION BY category_name ORDER BY revenue DESC, product_id))::INT
        AS position,
    product_id, revenue, qty_items
FROM sold
QUALIFY position <= 10
