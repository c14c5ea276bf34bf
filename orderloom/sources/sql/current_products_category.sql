-- Each key's smallest row of its highest batch.
SELECT DISTINCT ON (product_category_name) *
FROM raw_products_category
WHERE product_category_name IS NOT NULL
ORDER BY batch_no DESC, COLUMNS(*) NULLS FIRST
