WITH arrivals AS (
    SELECT order_id, order_item_id, min(batch_no) AS arrival FROM raw_order_items GROUP BY ALL
), entries AS (
    SELECT DISTINCT ON (product_id, batch_no) * FROM raw_products ORDER BY COLUMNS(*) NULLS FIRST
)
SELECT entries.product_category_name AS category_then, category_name AS category_now,
    entries.batch_no IS NOT NULL AS known_then, count(*) AS qty_items,
    coalesce(sum(price), 0)::DECIMAL(22,2) AS revenue
FROM stg_order_items line
JOIN arrivals USING (order_id, order_item_id)
LEFT JOIN stg_products USING (product_id)
ASOF LEFT JOIN entries ON line.product_id = entries.product_id AND arrival >= entries.batch_no
GROUP BY ALL
