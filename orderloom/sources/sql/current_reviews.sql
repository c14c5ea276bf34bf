-- Each key's smallest row of its highest batch.
SELECT DISTINCT ON (review_id) *
FROM raw_reviews
WHERE review_id IS NOT NULL
ORDER BY batch_no DESC, COLUMNS(*) NULLS FIRST
