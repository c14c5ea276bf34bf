WITH buyers AS (
    SELECT customer_unique_id,
        (max(max(purchased_at)::DATE) OVER () - max(purchased_at)::DATE)::INT AS recency_days,
        count(DISTINCT order_id) AS frequency, coalesce(sum(price), 0)::DECIMAL(22,2) AS monetary
    FROM stg_orders JOIN stg_customers USING (customer_id) LEFT JOIN stg_order_items USING (order_id)
    WHERE is_delivered AND purchased_at IS NOT NULL AND customer_unique_id IS NOT NULL
    GROUP BY customer_unique_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
