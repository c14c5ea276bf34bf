SELECT (delivered_customer_at::DATE - estimated_delivery_at::DATE)::INT AS days_late,
    count(*) AS qty_reviews, avg(review_score) AS avg_score,
    count(*) FILTER (review_score IN (1, 2)) / count(*) AS low_share,
    count(nullif(comment_message, '')) / count(*) AS comment_share
FROM stg_reviews JOIN stg_orders USING (order_id)
WHERE review_score BETWEEN 1 AND 5
GROUP BY ALL
