-- Each key's smallest row of its highest batch.
SELECT DISTINCT ON (customer_id) *
FROM raw_customers
WHERE customer_id IS NOT NULL
ORDER BY batch_no DESC, COLUMNS(*) NULLS FIRST
