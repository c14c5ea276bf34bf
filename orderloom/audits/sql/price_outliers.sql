-- Lines priced far from their product's median.
WITH usual AS (
    SELECT product_id, list(price ORDER BY price) AS prices, count(*) AS n,
        ((prices[(n + 1) // 2] + prices[n // 2 + 1]) * 0.5)::DECIMAL(13,3) AS median_price
    FROM stg_order_items
    WHERE price IS NOT NULL
    GROUP BY product_id
)
SELECT order_id, order_item_id, product_id, seller_id, price, median_price
FROM stg_order_items JOIN usual USING (product_id)
WHERE n >= 5 AND median_price > 0 AND (price > 5 * median_price OR 5 * price < median_price)
