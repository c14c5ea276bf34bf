-- Each key's smallest row of its highest batch.
SELECT DISTINCT ON (seller_id) *
FROM raw_sellers
WHERE seller_id IS NOT NULL
ORDER BY batch_no DESC, COLUMNS(*) NULLS FIRST
