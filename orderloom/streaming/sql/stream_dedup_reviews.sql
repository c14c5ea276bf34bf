SELECT DISTINCT * EXCLUDE (batch_no) FROM raw_reviews WHERE review_id IS NOT NULL
