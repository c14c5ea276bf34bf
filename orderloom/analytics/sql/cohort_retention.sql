WITH purchases AS (
    SELECT customer_unique_id AS buyer, purchased_at,
        date_trunc('month', min(purchased_at) OVER (PARTITION BY buyer))::DATE AS cohort_month
    FROM stg_orders JOIN stg_customers USING (customer_id)
    WHERE purchased_at IS NOT NULL AND buyer IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT buyer) AS cohort_size FROM purchases GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, purchased_at)::INT AS months_since,
    count(DISTINCT buyer) AS active_buyers, count(*) AS qty_orders, cohort_size,
    active_buyers / cohort_size AS retention
FROM purchases JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
