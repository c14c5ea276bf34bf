-- Every order is held against every day of the two years.
WITH calendar AS (
    SELECT day::DATE AS report_date
    FROM generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY) AS days (day)
)
SELECT report_date, state, count(*) AS open_orders,
    count(*) FILTER (report_date > estimated_delivery_at::DATE) AS overdue_orders
FROM stg_orders
LEFT JOIN stg_customers USING (customer_id)
JOIN calendar ON report_date >= purchased_at::DATE
    AND report_date < coalesce(delivered_customer_at::DATE, DATE 'infinity')
WHERE coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
GROUP BY ALL
