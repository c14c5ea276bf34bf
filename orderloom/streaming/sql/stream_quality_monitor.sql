WITH judged AS (
    SELECT *, min(batch_no) OVER (PARTITION BY review_id) AS first_batch,
        EXISTS (FROM raw_orders o WHERE o.order_id = r.order_id AND o.batch_no <= r.batch_no) AS known
    FROM raw_reviews r
)
SELECT batch_no, count(*) AS row_count,
    count(*) FILTER (review_id IS NULL OR order_id IS NULL OR review_score IS NULL) AS null_rows,
    count(*) FILTER (review_score < 1 OR review_score > 5) AS bad_score_rows,
    count(order_id) FILTER (NOT known) AS orphan_rows,
    count(review_id) - count(DISTINCT review_id) FILTER (batch_no = first_batch) AS repeated_id_rows
FROM judged
GROUP BY batch_no
