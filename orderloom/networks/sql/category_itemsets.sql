-- Frequent sets grow by one category at a time, within each basket that holds them.
WITH RECURSIVE held AS (
    SELECT DISTINCT order_id, category_name
    FROM stg_order_items JOIN stg_products USING (product_id)
    WHERE category_name IS NOT NULL
), grown AS (
    SELECT order_id, []::VARCHAR[] AS categories, count(*) OVER () AS n, n AS baskets
    FROM held
    GROUP BY order_id
    UNION ALL
    SELECT order_id, list_append(categories, category_name), n,
        count(*) OVER (PARTITION BY categories, category_name) AS holders
    FROM grown JOIN held USING (order_id)
    WHERE len(categories) = 0 OR category_name > categories[-1]
    QUALIFY holders >= 5 AND 1000 * holders >= n
)
SELECT DISTINCT categories, len(categories)::INT AS set_size, baskets, baskets / n AS support
FROM grown
WHERE len(categories) > 0
