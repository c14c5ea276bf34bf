-- Each key's smallest row of its highest batch.
SELECT DISTINCT ON (product_id) *
FROM raw_products
WHERE product_id IS NOT NULL
ORDER BY batch_no DESC, COLUMNS(*) NULLS FIRST
