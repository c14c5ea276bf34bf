WITH held AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM stg_order_items
    WHERE product_id IS NOT NULL
    GROUP BY order_id, product_id
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets_both,
    a.baskets AS baskets_a, b.baskets AS baskets_b, count(*) / a.baskets AS confidence,
    count(*) * (SELECT count(DISTINCT order_id) FROM held) / (a.baskets * b.baskets) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 2
