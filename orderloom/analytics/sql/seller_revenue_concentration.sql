WITH sold AS (
    SELECT seller_id, coalesce(sum(price), 0)::DECIMAL(22,2) AS revenue
    FROM stg_order_items JOIN stg_orders USING (order_id) JOIN stg_sellers USING (seller_id)
    GROUP BY seller_id
)
SELECT *, row_number() OVER best_first AS position,
    (sum(revenue) OVER best_first)::DECIMAL(22,2) AS cumulative_revenue,
    cumulative_revenue / nullif(sum(revenue) OVER (), 0) AS cumulative_share
FROM sold
WINDOW best_first AS (ORDER BY revenue DESC, seller_id)
